import csv
import io
import random

import pytest

from cinelake.sources import csv_files
from cinelake.sources.tables import FILE_BUNDLE_SCHEMA, MOVIE_COLUMNS, RATING_COLUMNS
from tests.support import assert_same_rows, load_rows, collect_rows

COLUMNS = ("a", "b", "c")
CELL_FRAGMENTS = [
    "x",
    "NA",
    ",",
    '"',
    '""',
    "\\",
    " ",
    "\t",
    "\n",
    "\r\n",
    "\r",
    "#",
    "é🎬",
    "'",
]


def random_cell(rng):
    return "".join(rng.choices(CELL_FRAGMENTS, k=rng.randrange(4)))


def random_file(rng):
    buffer = io.StringIO()
    for row_index in range(rng.randrange(60)):
        record = (
            [random_cell(rng) for _ in range(rng.randint(1, 5))]
            if row_index
            else COLUMNS
        )
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        line_terminator = rng.choice(["\n", "\r\n", "\n\n", "\r\n\r\n"])
        csv.writer(buffer, quoting=quoting, lineterminator=line_terminator).writerow(
            record
        )
    return buffer.getvalue()


def reference_csv_records(text):
    return [record for record in csv.reader(io.StringIO(text, newline="")) if record]


@pytest.fixture(scope="module")
def files():
    rng = random.Random(1)
    return [(f"{index}.csv", random_file(rng)) for index in range(60)]


def test_bundle_records_match_csv_module(spark, files):
    expected = [
        {"file_name": name, "record_pos": position}
        | {column: cell or None for column, cell in zip(COLUMNS, [*record, "", ""])}
        for name, text in files
        for position, record in enumerate(reference_csv_records(text)[1:], start=1)
    ]
    bundle_df = spark.createDataFrame(files, FILE_BUNDLE_SCHEMA)
    assert_same_rows(
        collect_rows(csv_files.parse_csv_records(bundle_df, COLUMNS)), expected
    )


def test_bundle_cells_match_csv_module(spark, files):
    expected = [
        {
            "file_name": name,
            "record_pos": position,
            "column_no": column_no,
            "cell": cell,
        }
        for name, text in files
        for position, record in enumerate(reference_csv_records(text))
        for column_no, cell in enumerate(record, start=1)
    ]
    bundle_df = spark.createDataFrame(files, FILE_BUNDLE_SCHEMA)
    assert_same_rows(collect_rows(csv_files.parse_csv_cells(bundle_df)), expected)


def test_csv_round_trip_preserves_values(spark, tmp_path):
    rng = random.Random(2)
    rows = [{column: random_cell(rng) for column in COLUMNS} for _ in range(3000)]
    reloaded_df = csv_files.write_and_reload_csv(
        spark.createDataFrame(rows), str(tmp_path / "table")
    )
    expected = [{column: cell or None for column, cell in row.items()} for row in rows]
    assert_same_rows(collect_rows(reloaded_df), expected)


@pytest.mark.parametrize(
    ("table", "columns"),
    [("movie_files", MOVIE_COLUMNS), ("rating_files", RATING_COLUMNS)],
)
def test_directory_source_matches_bundle_source(
    spark, awkward_dir, tmp_path, table, columns
):
    (tmp_path / table).mkdir()
    for file in load_rows(awkward_dir, table):
        (tmp_path / table / file["file_name"]).write_bytes(file["csv_text"].encode())
    dir_path = csv_files.resolve_source_path(spark, str(tmp_path), table)
    bundle_path = csv_files.resolve_source_path(spark, awkward_dir, table)
    assert_same_rows(
        collect_rows(csv_files.read_source_records(spark, dir_path, columns)),
        collect_rows(csv_files.read_source_records(spark, bundle_path, columns)),
    )
    assert_same_rows(
        collect_rows(
            csv_files.parse_csv_cells(csv_files.read_source_text(spark.read, dir_path))
        ),
        collect_rows(
            csv_files.parse_csv_cells(
                csv_files.read_source_text(spark.read, bundle_path)
            )
        ),
    )
    assert_same_rows(
        collect_rows(csv_files.list_source_files(spark, dir_path)),
        collect_rows(csv_files.list_source_files(spark, bundle_path)),
    )


def test_files_read_in_small_splits_match_csv_module(spark, files, tmp_path):
    edge_case_files = {
        "mixed ends.csv": "a,b\r\n1,p\n2,q\n3,r\r\n",
        "lf+crlf.csv": "\n\r\na,b\n1,p\r\n\r\n2,q\r\n",
        "quoted.csv": 'a,b\r\n1,"x\r\ny"\r\n2,"\n\n"',
        "stray quotes.csv": 'a,b\n5" disk,x\n1,"two\nlines",7"\n3,r\n',
        "long field.csv": 'a,b\n1,"' + 'line,""\n\n' * 500 + '"\n2,q\n',
    }
    file_contents = dict(files[:20]) | edge_case_files
    for name, text in file_contents.items():
        (tmp_path / name).write_bytes(text.encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "200")
    session.conf.set("spark.sql.files.maxPartitionNum", "8")
    lines_df = csv_files.read_source_text(session.read, str(tmp_path))
    assert (
        lines_df.filter("file_name = 'long field.csv'")
        .select("split")
        .distinct()
        .count()
        > 20
    )
    cells_df = csv_files.parse_csv_cells(lines_df)
    session.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(cells_df.collect()) == sorted(
        (name, position, column_no, cell)
        for name, text in file_contents.items()
        for position, record in enumerate(reference_csv_records(text))
        for column_no, cell in enumerate(record, start=1)
    )
