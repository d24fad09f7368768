import pytest

from cinelake.cli import build_parser, discover_jobs, main
from cinelake.operators.rating_model import RatingModel


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())


def test_cli_options_are_passed_to_job(spark, awkward_dir, tmp_path):
    model_args = [
        "--n-factors",
        "4",
        "--regularization",
        "0.3",
        "--n-iterations",
        "2",
        "--seed",
        "5",
    ]
    output_args = ["--output-dir", str(tmp_path), "--save", f"{tmp_path}/rows"]
    main(["mf_fit", awkward_dir, *output_args, *model_args])
    settings = RatingModel.load(spark, f"{tmp_path}/rating_model").settings
    assert (
        settings.items()
        >= {"regularization": 0.3, "n_iterations": 2, "seed": 5}.items()
    )
    assert len(spark.read.parquet(f"{tmp_path}/rows").first().features) == 4
