"""Structured Streaming jobs that incrementally update tables as files arrive.

Rows can arrive months late and must still be counted, so no watermark could safely evict Spark's
operator state. The jobs therefore keep their state in versioned Parquet tables and use
``foreachBatch`` to update only the affected rows. Batch ``n`` reads the table state prior to
version ``n + 1`` and commits that version, which makes batch replays idempotent.

Given an ``inbox`` directory, a job processes its new files and stops; rerun it with the same
``output_dir`` to process later files. Without an inbox it backfills from the stored input table.
"""
