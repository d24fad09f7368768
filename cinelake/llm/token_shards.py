"""Store a tokenized corpus as shard files that can be queried without decoding.

Each shard is a Zstandard-compressed Arrow file with a single row: the bit planes and alphabet of a
wavelet matrix, plus the ids and lengths of its documents. The ``manifest`` table next to the shards
records each shard's offset in the corpus. It is written last, so output without it is incomplete.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, crc32, exists, expr, lit

from cinelake.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    slice_by_size,
    split_text_batches,
)
from cinelake.llm.corpus import select_id_and_text
from cinelake.llm.task_files import require_empty_folder, open_file, write_file
from cinelake.llm.tokenizing import Encoder, broadcast_encoder
from cinelake.llm.wavelet import WaveletMatrix
from cinelake.operators.ordering import add_running_totals
from cinelake.sources import storage

_SLICE_BYTES = 4 << 20
_BATCH_TOKENS = 1 << 20


@dataclass(frozen=True)
class Shard:
    """Token ids of consecutive documents. Document ``d`` spans ``bounds[d]:bounds[d + 1]``."""

    matrix: WaveletMatrix
    doc_ids: pa.Array
    bounds: np.ndarray

    def to_bytes(self) -> pa.Buffer:
        """Serialize the shard as a compressed Arrow IPC file."""
        fields = {
            "doc_ids": self.doc_ids,
            "doc_tokens": pa.array(np.diff(self.bounds)),
            "alphabet": pa.array(self.matrix.alphabet),
            "planes": pa.array(
                [plane.packed for plane in self.matrix.planes], pa.large_binary()
            ),
        }
        columns = [
            pa.ListArray.from_arrays([0, len(data)], data) for data in fields.values()
        ]
        row = pa.record_batch(columns, names=list(fields))
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_file(sink, row.schema, options=options) as writer:
            writer.write_batch(row)
        return sink.getvalue()

    @classmethod
    def load(cls, path: str) -> "Shard":
        """Load a shard from a file."""
        with open_file(path) as stream:
            options = pa.ipc.IpcReadOptions(use_threads=False)
            row = pa.ipc.open_file(stream, options=options).get_batch(0)
        offsets = lengths_to_offsets(row["doc_tokens"].values.to_numpy())
        alphabet = row["alphabet"].values.to_numpy()
        planes = row["planes"].values.to_pylist()
        return cls(
            WaveletMatrix(int(offsets[-1]), alphabet, planes),
            row["doc_ids"].values,
            offsets,
        )


class TokenShards:
    """Reader for a sharded corpus. Positions are global token offsets in ``doc_id`` order."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = storage.qualify_path(spark, folder)
        self.manifest = spark.read.parquet(f"{folder}/manifest")

    def documents(self) -> DataFrame:
        """Return ``(doc_id, start, n_tokens, ids)``, with ids as little-endian 32-bit integers."""

        def decode(shard: Shard, start: int) -> Iterator[dict]:
            ids = to_binary_array(shard.matrix.decode(), shard.bounds)
            lengths = np.diff(shard.bounds)
            for rows in slice_by_size(lengths, _BATCH_TOKENS):
                yield {
                    "doc_id": shard.doc_ids[rows],
                    "start": start + shard.bounds[rows],
                    "n_tokens": lengths[rows],
                    "ids": ids[rows].cast(pa.binary()),
                }

        schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        return self._ask(self.manifest, decode, schema)

    def tokens_at(self, positions: Sequence[int]) -> DataFrame:
        """Return ``(position, token)`` for in-range positions, reading only the matching shards."""
        targets = np.unique(np.array(positions, np.int64))

        def lookup(shard: Shard, start: int) -> Iterator[dict]:
            hits = targets[(targets >= start) & (targets < start + shard.matrix.size)]
            yield {
                "position": hits,
                "token": shard.matrix.access(hits - start).astype(np.int64),
            }

        first = col("start")
        last = expr("start + n_tokens - 1")
        pruned_df = self.manifest.filter(
            exists(lit(targets), lambda x: x.between(first, last))
        )
        return self._ask(pruned_df, lookup, "position bigint, token bigint")

    def count_tokens(self, tokens: Sequence[int]) -> DataFrame:
        """Return ``(token, n)`` with the corpus frequency of each given token id."""
        targets = np.unique(np.array(tokens, np.int64))

        def count(shard: Shard, _: int) -> Iterator[dict]:
            yield {
                "token": targets,
                "n": np.fromiter(map(shard.matrix.count, targets), np.int64),
            }

        counts = self._ask(self.manifest, count, "token bigint, n bigint")
        return counts.groupBy("token").agg(F.sum("n").alias("n"))

    def occurrences(self, token: int) -> DataFrame:
        """Return ``(position, doc_id, offset)`` for every occurrence of a token id.

        ``position`` is relative to the corpus and ``offset`` is relative to the document.
        """

        def locate(shard: Shard, start: int) -> Iterator[dict]:
            for positions in shard.matrix.occurrences(token):
                rows = np.searchsorted(shard.bounds, positions, "right") - 1
                yield {
                    "position": start + positions,
                    "doc_id": shard.doc_ids.take(rows),
                    "offset": positions - shard.bounds[rows],
                }

        return self._ask(
            self.manifest, locate, "position bigint, doc_id bigint, offset bigint"
        )

    def _ask(self, shards: DataFrame, query_fn: Callable, schema: str) -> DataFrame:
        folder = self.folder

        def scan_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for entry in batch.to_pylist():
                    shard = Shard.load(f"{folder}/{entry['file']}")
                    yield from map(pa.record_batch, query_fn(shard, entry["start"]))

        # Set the partition count explicitly, or AQE would coalesce these small rows into one task.
        n_partitions = int(shards.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return (
            shards.select("file", "start")
            .repartition(n_partitions)
            .mapInArrow(scan_shards, schema)
        )


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int = 2,
    shard_tokens: int = 1 << 23,
) -> TokenShards:
    """Tokenize documents and write shards of about ``shard_tokens`` tokens to a new folder.

    A null or empty text is encoded as just ``end_id``. Documents are never split across shards, so
    a very long one produces an oversized shard. Every row is stored: null ids sort last, and rows
    with duplicate ids are ordered by the CRC-32 of their text. Other columns are ignored. Empty
    input produces an empty manifest.
    """
    spark = docs.sparkSession
    folder = require_empty_folder(spark, folder)
    get_encoder = broadcast_encoder(spark, tokenizer_path, end_id)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for shard_index, shard in enumerate(
            _build_shards(batches, get_encoder(), shard_tokens)
        ):
            filename = f"shard-{partition_id:08d}-{shard_index:06d}.wavelet"
            yield pa.record_batch(
                {
                    "file": [filename],
                    "n_docs": [len(shard.doc_ids)],
                    "n_tokens": [shard.matrix.size],
                    "n_bytes": [write_file(f"{folder}/{filename}", [shard.to_bytes()])],
                }
            )

    # Range partitioning collects a sample of the keys to the driver, so keep full texts out of them.
    keys = asc_nulls_last("doc_id"), crc32("text")
    sorted_df = (
        select_id_and_text(docs)
        .repartitionByRange(*keys)
        .sortWithinPartitions(*keys, "text")
    )
    files_df = storage.materialize(
        sorted_df.mapInArrow(
            write_partition,
            "file string, n_docs bigint, n_tokens bigint, n_bytes bigint",
        )
    )
    totals = add_running_totals(
        files_df.withColumn("one", lit(1)), ["one"], ["file"], "n_tokens"
    )
    manifest = totals.selectExpr(*files_df.columns, "running_total - n_tokens AS start")
    manifest.write.parquet(f"{folder}/manifest")
    return TokenShards(spark, folder)


def _build_shards(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, shard_tokens: int
) -> Iterator[Shard]:
    token_ids, doc_ids, lengths = [], [], []

    def flush() -> Shard:
        shard_token_ids = np.concatenate(token_ids)
        shard_doc_ids = pa.concat_arrays(doc_ids)
        offsets = lengths_to_offsets(np.concatenate(lengths))
        for buffer in (token_ids, doc_ids, lengths):
            buffer.clear()
        return Shard(WaveletMatrix.build(shard_token_ids), shard_doc_ids, offsets)

    for batch in split_text_batches(batches, min(shard_tokens, _SLICE_BYTES)):
        encoded, offsets = encoder.encode(batch["text"])
        token_ids.append(encoded)
        doc_ids.append(batch["doc_id"])
        lengths.append(np.diff(offsets))
        if sum(map(len, token_ids)) >= shard_tokens:
            yield flush()
    if token_ids:
        yield flush()
