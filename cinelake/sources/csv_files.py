"""Read and write RFC 4180 CSV with a header: quotes are doubled, and backslashes are literal.

A source export is either a directory of CSV files or a *bundle*: a Parquet table, named
``*.parquet``, that holds one whole file per row as ``(file_name, csv_text)``.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import expr, from_csv
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from cinelake.functions.sql import quote
from cinelake.sources import csv_lines, storage
from cinelake.sources.tables import FILE_BUNDLE_SCHEMA, table_path, build_string_schema

_QUOTE_OPTIONS = {"quote": '"', "escape": '"'}
_READ_OPTIONS = {**_QUOTE_OPTIONS, "header": True, "multiLine": True}
_WRITE_OPTIONS = {
    **_QUOTE_OPTIONS,
    "header": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# A record ends at the next unquoted line break. Blank lines do not match.
_RECORD_PATTERN = quote(r'(?:(?<![^,\n"])"[^"]*+"|[^"\r\n]++|\r(?!\n|\z)|"++)++')
_FIELD_PATTERN = quote(r'((?:"[^"]*+")++|[^,]*+),')
# Adjacent records are similar, so contiguous chunks compress better in shuffles and stored tables.
_RECORDS_PER_CHUNK = 256


def write_csv(frame: DataFrame, path: str) -> None:
    """Overwrite ``path`` with CSV files with headers. Nulls and empty strings read back as null."""
    frame.write.options(**_WRITE_OPTIONS).csv(path, mode="overwrite")


def read_csv(
    spark: SparkSession, path: str, schema: str | StructType | None = None
) -> DataFrame:
    """Read :func:`write_csv` output. Without a schema, columns are strings named by the header."""
    return spark.read.options(**_READ_OPTIONS).csv(path, schema=schema, lineSep="\n")


def write_and_reload_csv(frame: DataFrame, path: str) -> DataFrame:
    """Overwrite a CSV directory and read it back with the DataFrame's schema."""
    write_csv(frame, path)
    return read_csv(frame.sparkSession, path, frame.schema)


def resolve_source_path(spark: SparkSession, input_dir: str, name: str) -> str:
    """Return the CSV directory ``input_dir/name`` if it exists, else the matching bundle path."""
    csv_dir = f"{input_dir}/{name}"
    return csv_dir if storage.exists(spark, csv_dir) else table_path(input_dir, name)


def _is_bundle(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def list_source_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``file_name`` of each file in a CSV directory or bundle, including empty files."""
    if _is_bundle(path):
        return read_source_text(spark.read, path).select("file_name")
    file_names = pa.array(storage.list_names(spark, path), pa.string())
    return spark.createDataFrame(pa.table({"file_name": file_names}))


def read_source_text(
    reader: DataFrameReader | DataStreamReader, path: str
) -> DataFrame:
    """Read unparsed source text: one row per file for a bundle, or per line for a CSV directory."""
    if _is_bundle(path):
        return reader.schema(FILE_BUNDLE_SCHEMA).parquet(path)
    return csv_lines.read_lines(reader, path)


def _split_into_records(source_df: DataFrame) -> DataFrame:
    """Return one row per record (header at position 0), distributing large files across tasks."""
    if "csv_text" not in source_df.columns:
        return csv_lines.assemble_records(source_df)
    records_expr = f"posexplode(regexp_extract_all(csv_text, {_RECORD_PATTERN}, 0)) AS (record_pos, record)"
    chunk_id = expr(f"record_pos DIV {_RECORDS_PER_CHUNK}")
    return source_df.selectExpr("file_name", records_expr).repartition(
        "file_name", chunk_id
    )


def parse_csv_records(source_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse source text into ``file_name``, ``record_pos`` (1-based) and string ``columns``.

    Empty and missing fields are null. Extra fields are ignored.
    """
    parsed_record = from_csv("record", build_string_schema(columns), _QUOTE_OPTIONS)
    return (
        _split_into_records(source_df)
        .filter("record_pos > 0")
        .withColumn("cells", parsed_record)
        .selectExpr("file_name", "bigint(record_pos) AS record_pos", "cells.*")
    )


def parse_csv_cells(source_df: DataFrame) -> DataFrame:
    """Explode files of unknown schema into ``(file_name, record_pos, column_no, cell)`` rows."""
    fields_expr = f"regexp_extract_all(record || ',', {_FIELD_PATTERN}, 1)"
    unquote_expr = """replace(substr(field, 2, length(field) - 2), '""', '"')"""
    return (
        _split_into_records(source_df)
        .selectExpr(
            "file_name",
            "record_pos",
            f"posexplode({fields_expr}) AS (field_pos, field)",
        )
        .selectExpr(
            "file_name",
            "record_pos",
            "field_pos + 1 AS column_no",
            f"""if(field LIKE '"%"', {unquote_expr}, field) AS cell""",
        )
    )


def read_source_records(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> DataFrame:
    """Read the CSV directory or bundle at ``path`` and parse it with :func:`parse_csv_records`."""
    return parse_csv_records(read_source_text(spark.read, path), columns)
