"""Shared infrastructure for streaming jobs: file ingestion, checkpointing and backfills."""

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from cinelake.operators.quantiles import split_into_range_batches
from cinelake.sources import storage
from cinelake.sources.tables import SCHEMAS, read_table

# Maximum micro-batch size when processing a backlog.
MAX_BATCH_BYTES = 256 * 2**30
# By default Spark ignores files over a week older than the newest, which can skip moved files.
_UNLIMITED_FILE_AGE = "1000000d"

# A backfill splits a table into this many micro-batches, by ranges of these expressions.
N_MICRO_BATCHES = 3
ARRIVAL_ORDER = {
    "ratings": "unix_date(export_date)",
    "movie_updates": "update_no",
    "prediction_requests": "request_id",
    "rating_files": "crc32(file_name)",
}


def split_into_micro_batches(df: DataFrame, table: str) -> list[DataFrame]:
    """Split rows of the named input table into micro-batches in arrival order."""
    return split_into_range_batches(df, ARRIVAL_ORDER[table], N_MICRO_BATCHES)


def _compute_checksum(df: DataFrame) -> Row:
    return df.selectExpr("count(*)", "sum(cast(xxhash64(*) AS decimal(38)))").first()


class StreamingJob:
    """Base class for jobs that process new files of ``table`` and keep all state in ``folder``."""

    table = "ratings"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def run(self, data_dir: str, inbox: str | None = None) -> None:
        """Process new files in ``inbox`` if given; otherwise backfill from the stored table."""
        if inbox:
            self.catch_up(inbox)
        else:
            self.backfill(
                split_into_micro_batches(
                    read_table(self.spark, data_dir, self.table), self.table
                )
            )

    def catch_up(self, inbox: str) -> None:
        """Resume from the checkpoint, process all new files in ``inbox``, and stop."""
        reader = self.spark.readStream.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
        reader = reader.option("maxFileAge", _UNLIMITED_FILE_AGE)
        writer = self.sink(self.source(reader, inbox)).trigger(availableNow=True)
        query = writer.option("checkpointLocation", f"{self.folder}/progress").start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def backfill(self, batches: list[DataFrame]) -> None:
        """Write each batch to the job's own inbox if missing, restarting the query after each.

        An interrupted backfill can only resume on the same data; send new rows to a live inbox.
        """
        inbox = f"{self.folder}/inbox"
        for index, batch in enumerate(batches):
            batch_path = f"{inbox}/{index}.parquet"
            staging_path = f"{inbox}/_{uuid.uuid4().hex}"
            if not storage.exists(self.spark, batch_path):
                batch.write.parquet(staging_path)
                storage.rename(self.spark, staging_path, batch_path)
            elif _compute_checksum(batch) != _compute_checksum(
                self.spark.read.parquet(batch_path)
            ):
                raise ValueError(
                    f"{self.table} has changed since it was backfilled into {self.folder}; "
                    "send new rows through an inbox, or backfill into a new folder"
                )
            self.catch_up(f"{inbox}/*.parquet")

    def source(self, reader: DataStreamReader, inbox: str) -> DataFrame:
        """Return the input stream; defaults to Parquet files with the table's declared schema."""
        return reader.schema(SCHEMAS[self.table]).parquet(inbox)

    def sink(self, rows: DataFrame) -> DataStreamWriter:
        """Build the writer; defaults to :meth:`apply`. Version 0 is reserved for initial state."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with storage.scratch():
                self.apply(batch, batch_id + 1)

        return rows.writeStream.foreachBatch(process_batch)

    def apply(self, batch: DataFrame, version: int) -> None:
        """Process one micro-batch and commit the changes as ``version`` of the job's tables."""
        raise NotImplementedError
