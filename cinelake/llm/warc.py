"""Read and write web pages as WARC archives, with payload deduplication."""

import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    length,
    lit,
    sha2,
    substring_index,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cinelake.llm.corpus import text_or_empty
from cinelake.llm.task_files import require_empty_folder, open_file, write_file
from cinelake.llm.warc_records import DamagedRecordError, encode_record, read_records
from cinelake.sources.storage import with_join_hint, materialize

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "problem": pa.string(),
    }
)

_URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="
_BATCH_BYTES = 4 << 20
_RECORD_BYTES = 1 << 10


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    level: int = 4,
) -> DataFrame:
    """Write ``(page_id, url, html)`` to a new folder, one archive per task, and return the manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest
    ``page_id`` is written as a response, and the others as revisit records that refer to it.

    Null html becomes an empty payload and a null url becomes ``about:blank``; characters that are
    invalid in a URI are percent-encoded. Null ids sort last. Duplicate rows produce duplicate
    records, so all rows tied for the smallest id are responses. Other columns are ignored, and
    empty input writes no archives.
    """
    spark = pages.sparkSession
    folder = require_empty_folder(spark, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    captures = pages.select(
        col("page_id").cast("bigint").alias("page_id"),
        coalesce("url", lit("about:blank")).alias("url"),
        text_or_empty("html").cast("binary").alias("payload"),
    ).withColumn("digest", sha2("payload", 256))
    originals = (
        captures.where(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            expr("min(struct(isnull(page_id), page_id, url)) AS first"),
            expr("count(*) AS n"),
        )
        .where("n > 1")
        .selectExpr(
            "digest", "first.page_id AS original_id", "first.url AS original_url"
        )
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        members = (encode_record(*_build_record(date, **row), level) for row in rows)
        if first_member := next(members, None):
            file_name = f"pages-{TaskContext.get().partitionId():08d}.warc.gz"
            n_bytes = write_file(
                f"{folder}/{file_name}", chain([first_member], members)
            )
            yield pa.record_batch({"file": [file_name], "n_bytes": [n_bytes]})

    joined = captures.join(with_join_hint(materialize(originals)), "digest", "left")
    joined.mapInArrow(write_partition, "file string, n_bytes bigint").write.parquet(
        f"{folder}/manifest"
    )
    return spark.read.parquet(f"{folder}/manifest")


def read_archives(spark: SparkSession, folder: str, strict: bool = True) -> DataFrame:
    """Read all records from the ``*.warc.gz`` files under a folder and verify their digests.

    Each file is streamed by a single task. A corrupt record fails the job if ``strict``; otherwise
    it produces a row with a ``problem`` and no payload. Empty files and folders produce no rows.
    """

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            rows, buffered_bytes = [], 0
            with open_file(path) as stream:
                for record in read_records(stream):
                    if record.problem and strict:
                        raise DamagedRecordError(
                            f"{path} at byte {record.offset}: {record.problem}"
                        )
                    rows.append({"file": path, **vars(record)})
                    buffered_bytes += _RECORD_BYTES + len(record.payload or b"")
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    reader = spark.read.options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
    paths = reader.load(folder, format="binaryFile").select("path")
    return paths.mapInArrow(read_partition, from_arrow_schema(RECORD_SCHEMA))


def extract_pages(records: DataFrame) -> DataFrame:
    """Convert response and revisit records to page rows.

    ``payload_bytes`` and ``payload_digest`` describe the full payload. A revisit has a null
    ``payload``; ``refers_to`` is the id of the page that stores it.
    """

    def warc_field(name: str) -> Column:
        return col("fields")[f"warc-{name}"]

    is_response = warc_field("type") == "response"
    content_length = col("http_fields")["content-length"].try_cast("bigint")
    return records.where(warc_field("type").isin("response", "revisit")).select(
        warc_field("page-id").try_cast("bigint").alias("page_id"),
        when(is_response, length("payload"))
        .otherwise(content_length)
        .alias("payload_bytes"),
        substring_index(warc_field("payload-digest"), ":", -1).alias("payload_digest"),
        warc_field("type").alias("record_type"),
        warc_field("refers-to-page-id").try_cast("bigint").alias("refers_to"),
        warc_field("target-uri").alias("url"),
        when(is_response, col("payload")).alias("payload"),
    )


def _build_record(
    date: str,
    page_id: int | None,
    url: str,
    payload: bytes,
    digest: str,
    original_id: int | None,
    original_url: str | None,
) -> tuple[dict[str, object], bytes]:
    """Build the header fields and content block of a page's WARC record."""
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(date, page_id, url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, _URI_SAFE_CHARS),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    ) % len(payload)
    if original_id in (None, page_id):
        return fields, http_header + payload
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(date, original_id, original_url, digest),
        "WARC-Refers-To-Target-URI": quote(original_url, _URI_SAFE_CHARS),
        "WARC-Refers-To-Date": date,
        "WARC-Refers-To-Page-ID": original_id,
    }
    return fields | revisit_fields, http_header


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"
