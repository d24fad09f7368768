"""Run jobs in a separate Spark session: ``python -m tests.other_cluster DATA OUT CORES JOB...``.

Automatic broadcast joins and adaptive query execution are disabled. Each result is written to
``OUT/JOB`` and the event log to ``OUT/events``.
"""

import sys
from pathlib import Path

from cinelake.cli import discover_jobs
from cinelake.session import create_session_builder


def main(data_dir: str, output_dir: str, cores: str, *job_names: str) -> None:
    Path(output_dir, "events").mkdir(parents=True)
    spark_conf = {
        "spark.default.parallelism": cores,
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.driver.memory": "2g",
        "spark.ui.enabled": "false",
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": f"{output_dir}/events",
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
    }
    spark = (
        create_session_builder()
        .master(f"local[{cores}]")
        .config(map=spark_conf)
        .getOrCreate()
    )
    for job_name in job_names:
        spark.sparkContext.setLocalProperty("job_under_test", job_name)
        discover_jobs()[job_name](spark, data_dir).write.parquet(
            f"{output_dir}/{job_name}"
        )
    spark.stop()


if __name__ == "__main__":
    main(*sys.argv[1:])
