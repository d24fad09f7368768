import inspect
import json
import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import Row

from cinelake.session import create_session_builder
from cinelake.sources.tables import SCHEMAS
from tests.awkward_rows import EDGE_CASE_ROWS
from tests.support import load_rows, sample_dir, write_tables

UNUSED_EVENTS = [
    f"SparkListener{event}"
    for event in (
        "TaskStart",
        "TaskEnd",
        "StageSubmitted",
        "StageCompleted",
        "JobStart",
    )
]

# Matches cross joins, nested loop joins, row-at-a-time Python UDFs and unpartitioned windows.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
    r"|windowspecdefinition\((?:specifiedwindowframe|[^,]* (?:ASC|DESC))"
)


@pytest.fixture(scope="session")
def event_folder(tmp_path_factory):
    return tmp_path_factory.mktemp("events")


@pytest.fixture(scope="session")
def spark(event_folder):
    session = (
        create_session_builder("cinelake tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.default.parallelism", "3")
        .config("spark.driver.memory", "6g")
        .config("spark.stage.maxConsecutiveAttempts", "50")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a large UTC offset to expose any dependency on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.eventLog.enabled", "true")
        .config("spark.eventLog.dir", str(event_folder))
        .config("spark.eventLog.compress", "false")
        .config("spark.eventLog.rolling.enabled", "false")
        .config("spark.eventLog.excludedPatterns", ",".join(UNUSED_EVENTS))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def new_plans(spark, event_folder):
    """Yield a function that returns the physical plans executed since its last call."""
    with next(event_folder.glob("[!.]*")).open(encoding="utf-8") as event_log:

        def read_plans() -> list[str]:
            spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
            field = "physicalPlanDescription"
            return [
                json.loads(line)[field]
                for line in event_log.readlines()
                if f'"{field}"' in line
            ]

        yield read_plans


@pytest.fixture(autouse=True)
def scalable_plans(new_plans):
    """Fail any test that executes a physical plan with an operator that does not scale."""
    yield
    assert not {
        match for plan in new_plans() for match in UNSCALABLE_PLAN_PATTERN.findall(plan)
    }


@pytest.fixture
def shuffles(spark, new_plans):
    """Disable auto broadcast joins and yield a function that lists each new shuffle's columns."""
    new_plans()

    def read_shuffle_columns() -> list[set[str]]:
        plans = "".join(new_plans())
        assert not UNSCALABLE_PLAN_PATTERN.findall(plans)
        exchange_inputs = set(re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plans))
        assert exchange_inputs
        return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield read_shuffle_columns
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(scope="session")
def small_dir():
    """Return a sample dataset large enough for model evaluation."""
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return the smallest sample dataset with edge-case rows appended to every table."""
    tables = {
        name: load_rows(sample_dir("sf0.001"), name) + EDGE_CASE_ROWS[name]
        for name in SCHEMAS
    }
    return write_tables(tmp_path_factory.mktemp("awkward"), tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


class JobRun:
    """Run a job and expose its ``output_dir`` and result (``table``, ``dicts`` or ``rows``)."""

    def __init__(self, spark, job, data_dir, output_dir):
        accepts_output_dir = "output_dir" in inspect.signature(job).parameters
        self.output_dir = output_dir
        self.table = job(
            spark, data_dir, **{"output_dir": output_dir} if accepts_output_dir else {}
        ).toArrow()

    @property
    def dicts(self) -> list[dict]:
        return self.table.to_pylist()

    @property
    def rows(self) -> list[Row]:
        return [Row(**row) for row in self.dicts]


@pytest.fixture(scope="session")
def job_runs(request, spark, tmp_path_factory):
    """Run the jobs of all selected ``job``-marked tests concurrently, as small jobs mostly wait."""
    futures = {}
    with ThreadPoolExecutor(8) as pool:
        for item in request.session.items:
            if mark := item.get_closest_marker("job"):
                job, data_fixture = mark.args
                job_dirs = request.getfixturevalue(data_fixture), str(
                    tmp_path_factory.mktemp("out")
                )
                futures[item.nodeid] = pool.submit(JobRun, spark, job, *job_dirs)
    return futures


@pytest.fixture
def run(request, job_runs) -> JobRun:
    """Return the result of the job given in this test's ``job`` marker."""
    return job_runs[request.node.nodeid].result()
