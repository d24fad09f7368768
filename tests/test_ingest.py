import json
import logging

from cinelake.operators.cleaning import NESTED_COLUMNS
from cinelake.plans import ingest, steps
from cinelake.statements import load_statement
from tests import brute_force
from tests.awkward_rows import make_raw_movie
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    load_rows,
    collect_rows,
    run_sql,
    write_tables,
)


def reference_typed_record(raw):
    id_name_fields = {"id": "bigint", "name": "string"}
    list_schemas = {
        "genres": id_name_fields,
        "production_companies": id_name_fields,
        "production_countries": {"iso_3166_1": "string", "name": "string"},
        "spoken_languages": {"iso_639_1": "string", "name": "string"},
    }
    collection_fields = id_name_fields | {
        "poster_path": "string",
        "backdrop_path": "string",
    }
    numeric_columns = ("popularity", "revenue", "runtime", "vote_average")
    return {
        **raw,
        **{
            name: brute_force.parse_integer(raw[name])
            for name in ("id", "budget", "vote_count")
        },
        **{name: brute_force.number(raw[name]) for name in numeric_columns},
        **{
            name: {"True": True, "False": False}.get(raw[name])
            for name in ("adult", "video")
        },
        **{
            name: brute_force.parse_struct_list(raw[name], fields)
            for name, fields in list_schemas.items()
        },
        "release_date": brute_force.parse_date(raw["release_date"]),
        "belongs_to_collection": brute_force.parse_struct(
            raw["belongs_to_collection"], collection_fields
        ),
    }


def test_typed_export_matches_python(spark, small_dir, awkward_dir):
    for data_dir in (small_dir, awkward_dir):
        rows = collect_rows(ingest.typed_movie_export(spark, data_dir))
        typed = {row["record_no"]: row for row in rows}
        raw = load_rows(data_dir, "movies_raw")
        assert typed == {row["record_no"]: reference_typed_record(row) for row in raw}


def test_nested_cells_as_json_match_python(spark, awkward_dir):
    rows = collect_rows(steps.nested_cells_as_json(spark, awkward_dir))
    converted = {row["record_no"]: row for row in rows}
    for raw in load_rows(awkward_dir, "movies_raw"):
        for name in NESTED_COLUMNS:
            decoded = json.loads(converted[raw["record_no"]][name] or "null")
            assert decoded == brute_force.parse_literal(raw[name])


def test_handoff_csv_round_trip_is_lossless(spark, awkward_dir):
    rows = collect_rows(ingest.handoff_csv_round_trip(spark, awkward_dir))
    for row in rows:
        assert json.loads(row.pop("genres_text")) == row["genres"]
        assert json.loads(row.pop("tokens_text")) == row["tagline_tokens"]
    clean = run_sql(awkward_dir, load_statement("clean_movies")).to_pylist()
    expected = [
        {name: None if cell == "" else cell for name, cell in row.items()}
        for row in clean
    ]
    assert_same_rows(rows, expected)


def test_rating_csv_round_trip_is_lossless(spark, awkward_dir):
    round_tripped = steps.ratings_as_csv(spark, awkward_dir)
    assert_matches_sql(round_tripped, awkward_dir, load_statement("rating_triples"))


def test_cleaning_logs_counts_and_overwrites_output(
    spark, awkward_dir, tmp_path, caplog
):
    # The malformed values are synthetic.
    raw = [
        make_raw_movie(1, "Farce"),
        make_raw_movie(
            2, genres="[{'id': 1}]", belongs_to_collection="{'name': 'Cut sho"
        ),
        make_raw_movie(3, genres="unsorted"),
        make_raw_movie(4, genres=None),
        make_raw_movie(5, genres="unsorted", vote_count="NaN"),
    ]
    data_dir = write_tables(tmp_path / "in", {"movies_raw": raw})
    output_dir = str(tmp_path / "out")
    ingest.clean_movies(spark, awkward_dir, output_dir)
    caplog.clear()
    with caplog.at_level(logging.INFO, "cinelake"):
        ingest.clean_movies(spark, data_dir, output_dir)
    assert caplog.messages == [
        "movies: 5 rows x 24 columns before cleaning, 4 rows x 8 columns after; "
        "2 malformed genre cells, 1 malformed collection cells"
    ]
    assert spark.read.parquet(f"{output_dir}/clean_movies").count() == 4


def test_quarantine_preserves_raw_values(spark, awkward_dir, tmp_path):
    ingest.movie_rejects(spark, awkward_dir, str(tmp_path))
    rejected = collect_rows(
        spark.read.parquet(f"{tmp_path}/rejected_movies").drop("missing", "malformed")
    )
    valid_keys = set(
        run_sql(awkward_dir, load_statement("valid_records"))["record_no"].to_pylist()
    )
    raw = load_rows(awkward_dir, "movies_raw")
    assert_same_rows(
        rejected, [row for row in raw if row["record_no"] not in valid_keys]
    )


def test_landing_logs_cell_count_and_first_records(spark, awkward_dir, caplog):
    with caplog.at_level(logging.INFO, "cinelake"):
        n_records = ingest.land_movie_export(spark, awkward_dir).count()
    assert f"landed {23 * n_records} cells" in caplog.text
    assert caplog.text.count("record_pos=") == 3
