"""Test that job results are unchanged when shuffle outputs are lost, as on executor failure."""

import threading
from contextlib import contextmanager

import pytest

from cinelake.plans import rankings, refresh
from cinelake.statements import load_statement
from tests.support import assert_matches_sql


@contextmanager
def losing_shuffle_outputs(spark, every_seconds):
    context = spark.sparkContext._jsc.sc()
    host = context.env().blockManager().blockManagerId().host()
    stop_event = threading.Event()

    def simulate_worker_loss():
        interval = every_seconds
        while not stop_event.wait(interval):
            context.dagScheduler().workerRemoved("worker", host, "lost for the test")
            # Back off exponentially so the job can finish even on a slow machine.
            interval *= 1.1

    thread = threading.Thread(target=simulate_worker_loss)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize("job", [refresh.daily_refresh, rankings.genre_rankings])
def test_job_recovers_from_lost_shuffle_outputs(spark, small_dir, job):
    with losing_shuffle_outputs(spark, every_seconds=0.5):
        assert_matches_sql(
            job(spark, small_dir), small_dir, load_statement(job.__name__)
        )
