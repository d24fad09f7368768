"""CLI entry point: ``python -m cinelake JOB DATA_DIR [options]``; supports ``spark-submit``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass, replace
from types import ModuleType

from pyspark.sql import DataFrame

from cinelake.plans import (
    analysis,
    audits,
    catalog,
    ingest,
    maintenance,
    models,
    rankings,
    ratings,
    recommendations,
    refresh,
    republish,
    similarity,
    steps,
)
from cinelake.session import create_session_builder
from cinelake.sources.storage import scratch
from cinelake.streaming import (
    daily_totals,
    genres,
    rating_files,
    scoring,
    sessions,
    votes,
)

_PIPELINE_MODULES = (refresh, republish, analysis)
_BATCH_MODULES = (
    ingest,
    audits,
    catalog,
    rankings,
    similarity,
    ratings,
    models,
    recommendations,
)
_INCREMENTAL_MODULES = (
    maintenance,
    rating_files,
    votes,
    daily_totals,
    sessions,
    genres,
    scoring,
)
_MODULES = (*_PIPELINE_MODULES, *_BATCH_MODULES, *_INCREMENTAL_MODULES, steps)


def discover_jobs(
    modules: Sequence[ModuleType] = _MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return jobs by name: public functions whose first parameters are ``spark, data_dir``."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


def _get_parameter_defaults(job: Callable[..., DataFrame]) -> dict[str, object]:
    parameters = list(inspect.signature(job).parameters.values())[2:]
    return {parameter.name: parameter.default for parameter in parameters}


def build_parser(modules: Sequence[ModuleType] = _MODULES) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an option for each extra job parameter."""
    parser = argparse.ArgumentParser(
        prog="cinelake", description="Run one job on a data folder."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--save", help="write the result to this new Parquet folder"
        )
        for parameter, default in _get_parameter_defaults(job).items():
            options = vars(default) if is_dataclass(default) else {parameter: default}
            for option, value in options.items():
                subparser.add_argument(
                    "--" + option.replace("_", "-"),
                    type=str if value is None else type(value),
                    default=value,
                    help=None if value is None else f"default: {value}",
                )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _MODULES
) -> None:
    """Run the requested job, then write its result to Parquet or show the first rows."""
    args = vars(build_parser(modules).parse_args(argv))
    options = {
        name: (
            replace(
                default, **{field.name: args[field.name] for field in fields(default)}
            )
            if is_dataclass(default)
            else args[name]
        )
        for name, default in _get_parameter_defaults(args["job"]).items()
    }
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cinelake").setLevel(logging.INFO)
    spark = create_session_builder(f"cinelake {args['job'].__name__}").getOrCreate()
    with scratch():
        result_df = args["job"](spark, args["data_dir"], **options)
        if args["save"]:
            result_df.write.parquet(args["save"])
        else:
            result_df.show(truncate=40)
