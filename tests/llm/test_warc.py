import base64
import gzip
import hashlib
import io
import random
from collections import Counter
from itertools import accumulate

import pytest

from cinelake.llm.corpus import read_table
from cinelake.llm.warc import extract_pages, read_archives, write_archives
from cinelake.llm.warc_records import encode_record, read_records
from tests.support import load_rows

VALID_RECORD = encode_record({"WARC-Type": "resource"}, b"sound", level=6)


def corrupt_record(old, new):
    return gzip.compress(gzip.decompress(VALID_RECORD).replace(old, new))


# Deliberately corrupted records, keyed by the error message the reader should report.
CORRUPT_RECORDS = {
    "warc-block-digest does not match": corrupt_record(b"sound", b"round"),
    "does not end at its content length": corrupt_record(b"Length: 5", b"Length: 4"),
    "lacks a version": corrupt_record(b"WARC/1.1", b"HTTP/1.1"),
    "unknown algorithm": corrupt_record(b"sha256", b"none"),
    "header does not end": gzip.compress(b"WARC/1.1\r\n"),
    "incorrect data check": VALID_RECORD[:-8] + bytes(4) + VALID_RECORD[-4:],
    "incorrect header check": b"junk" * 10_000,
    "warc-payload-digest": encode_record(
        {"WARC-Payload-Digest": "sha256:00"}, b"x", level=6
    ),
}


def test_reads_records_of_any_size_in_order():
    rng = random.Random(0)
    blocks = [
        b"",
        b"\r\n\r\nWARC/1.1\r\n",
        bytes(3_000_000),
        rng.randbytes(200_000),
        VALID_RECORD,
    ]
    blocks += [rng.randbytes(rng.randrange(3_000)) for _ in range(300)]
    gzip_members = [
        encode_record({"WARC-Type": "resource"}, block, level=1) for block in blocks
    ]
    records = list(read_records(io.BytesIO(b"".join(gzip_members))))
    assert [record.payload for record in records] == blocks
    assert [record.offset for record in records] == [
        0,
        *accumulate(map(len, gzip_members[:-1])),
    ]


def test_parses_record_from_third_party_writer():
    digest = base64.b32encode(hashlib.sha1(b"hello").digest())
    block = b"HTTP/1.0 200 OK\r\nServer: x\r\n\r\nhello"
    header = (
        b"WARC/1.0\r\nwarc-type:response\r\n"
        b"Content-Type: application/http;\r\n msgtype=response\r\n"
        b"WARC-Payload-Digest: sha1:%b\r\nContent-Length: %d" % (digest, len(block))
    )
    (record,) = read_records(
        io.BytesIO(gzip.compress(b"\r\n\r\n".join([header, block, b""])))
    )
    assert (record.problem, record.payload, record.http_fields) == (
        None,
        b"hello",
        {"server": "x"},
    )


@pytest.mark.parametrize("problem", CORRUPT_RECORDS)
def test_reports_corrupt_record_once_and_continues_reading(problem):
    first, corrupt, last = read_records(
        io.BytesIO(VALID_RECORD + CORRUPT_RECORDS[problem] + VALID_RECORD)
    )
    assert first.payload == last.payload == b"sound"
    assert problem in corrupt.problem and corrupt.offset == len(VALID_RECORD)


def test_truncated_archive_fails_only_in_strict_mode(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(VALID_RECORD + VALID_RECORD[:-3])
    (tmp_path / "empty.warc.gz").touch()
    with pytest.raises(Exception, match="ends inside a record"):
        read_archives(spark, str(tmp_path)).collect()
    records = (
        read_archives(spark, str(tmp_path), strict=False).orderBy("offset").collect()
    )
    assert [record.payload for record in records] == [b"sound", None]


def test_payloads_round_trip_directly_or_via_revisit_records(
    spark, odd_corpus, tmp_path
):
    archive_dir = str(tmp_path / "my archives")
    write_archives(read_table(spark, odd_corpus, "pages").repartition(3), archive_dir)
    records_df = read_archives(spark, archive_dir)
    rows = records_df.collect()
    payloads_by_id = {row.fields["warc-record-id"]: row.payload for row in rows}
    bodies = (
        payloads_by_id.get(row.fields.get("warc-refers-to"), row.payload)
        for row in rows
    )
    restored = Counter(
        zip((row.fields.get("warc-page-id", "None") for row in rows), bodies)
    )
    pages = load_rows(odd_corpus, "pages")
    assert restored == Counter(
        (str(page["page_id"]), (page["html"] or "").encode()) for page in pages
    )
    assert {row.payload for row in rows if row.fields["warc-type"] == "revisit"} == {
        b""
    }
    urls = {row.url for row in extract_pages(records_df).select("url").collect()}
    assert urls >= {"about:blank", "http://a.example/a%20b%0D%0AWARC-Type:%20x"}
