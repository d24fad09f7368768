from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr

from cinelake.plans.models import converged_rating_biases
from cinelake.session import run_in_parallel
from cinelake.sources import publishing, storage
from cinelake.sources.csv_files import read_csv
from cinelake.sources.versioned import VersionedTable
from cinelake.streaming.rating_files import DeduplicatedRatingsTable
from cinelake.streaming.votes import stream_movie_votes

SCHEMA = "key bigint, value string"


def make_key_value_df(spark, **values):
    return spark.createDataFrame(
        [(ord(key), value) for key, value in values.items()], SCHEMA
    )


def collect_key_values(df):
    return sorted((chr(int(key)), value) for key, value in df.collect())


def make_failing_df(spark):
    return spark.range(9).selectExpr(
        "id AS key", "if(id < 8, '1', raise_error('stop')) AS value"
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = storage.materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert storage.get_app_checkpoint_dir(spark).split(":")[-1] in file
    assert spark.conf.get(storage.CHECKPOINT_DIR_KEY, "").split(":")[-1] in file


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=storage.CHECKPOINT_DIR_KEY):
        storage.get_app_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_commits_upsert_rows_across_snapshots(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), SCHEMA, ("key",), snapshot_every=2, bucket_by="0"
    )
    assert collect_key_values(table.read()) == []
    for version, changes in enumerate(
        [{"a": "0", "b": "0"}, {"b": "1"}, {"c": "2"}, {"a": "3"}]
    ):
        assert table.next_version() == version
        table.commit(make_key_value_df(spark, **changes))
    assert collect_key_values(table.read()) == [("a", "3"), ("b", "1"), ("c", "2")]
    assert collect_key_values(table.read(before=2)) == [("a", "0"), ("b", "1")]
    assert collect_key_values(
        table.read(matching=make_key_value_df(spark, a="", z="").select("key"))
    ) == [("a", "3")]
    assert len({file.rsplit("/", 1)[0] for file in table.read().inputFiles()}) == 2


def test_merge_commits_are_idempotent_and_atomic(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(expr("string(sum(int(value))) AS value"))

    table = VersionedTable(
        spark, str(tmp_path), SCHEMA, ("key",), sum_by_key, snapshot_every=2
    )
    for version in (0, 1, 1):
        table.commit(make_key_value_df(spark, a="1"), version)
    with pytest.raises(Exception, match="stop"):
        table.commit(make_failing_df(spark))
    make_key_value_df(spark, a="half").write.parquet(
        f"{tmp_path}/changes/000000002", mode="append"
    )
    assert collect_key_values(table.read()) == [("a", "2")]
    for total in ("7", "12"):
        table.commit(make_key_value_df(spark, a="5"))
        assert collect_key_values(table.read()) == [("a", total)]


def test_compacts_only_frequently_updated_buckets(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), SCHEMA, snapshot_every=2, bucket_by="key"
    )
    for changes in [
        {"a": "0", "b": "0"},
        {"a": "1"},
        {"a": "2"},
        {"a": "3"},
        {"c": "4"},
    ]:
        table.commit(make_key_value_df(spark, **changes))
    assert collect_key_values(table.read()) == [*zip("aaaabc", "012304")]
    assert collect_key_values(
        table.read(near=make_key_value_df(spark, b="", z=""))
    ) == [("b", "0")]
    snapshots_df = spark.read.parquet(f"{tmp_path}/snapshots/*").select("key", "value")
    assert collect_key_values(snapshots_df) == [*zip("aaa", "012")]
    assert table.expired_folders() == [
        f"{tmp_path}/changes/00000000{n}" for n in (1, 2)
    ]


def test_state_scan_is_pruned_for_small_batch_with_late_row(spark, tmp_path):
    history_df = spark.range(300_000).selectExpr(
        "id AS user_id",
        "id AS movie_id",
        "3D AS rating",
        "pmod(hash(id), 60000000) AS rated_at",
    )
    dedup_state = DeduplicatedRatingsTable(spark, str(tmp_path))
    dedup_state.add(history_df, version=0)
    batch_df = spark.createDataFrame(
        [(5,), (30_000_000,), (59_999_000,)], "rated_at bigint"
    )
    state_df = dedup_state.table.read(near=batch_df)
    n_returned = len(state_df.collect())
    scan = state_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < n_returned <= scan.metrics().apply("numOutputRows").value() < 10_000


@pytest.fixture
def base(spark, tmp_path):
    old_df = make_key_value_df(spark, a="old", b="old")
    publishing.publish(spark, {"first": old_df, "second": old_df}, str(tmp_path))
    return str(tmp_path)


def read_published_tables(spark, base_dir):
    return [
        collect_key_values(read_csv(spark, f"{base_dir}/{name}"))
        for name in ("first", "second")
    ]


def test_publish_overwrites_existing_tables(spark, base):
    new_df = make_key_value_df(spark, c=' "new",\n')
    publishing.publish(spark, {"first": new_df, "second": new_df.limit(0)}, base)
    assert read_published_tables(spark, base) == [[("c", ' "new",\n')], []]
    assert storage.list_names(spark, base) == ["first", "second"]


def test_failed_write_preserves_published_tables(spark, base):
    before = read_published_tables(spark, base)
    with pytest.raises(Exception, match="stop"):
        tables = {
            "first": make_key_value_df(spark, c="new"),
            "second": make_failing_df(spark),
        }
        publishing.publish(spark, tables, base)
    assert read_published_tables(spark, base) == before


def test_failed_rename_rolls_back_publish(spark, base, monkeypatch):
    before = read_published_tables(spark, base)
    original_rename = storage.rename

    def fail_last_rename(spark, source, target):
        if "_incoming" in source and source.endswith("second"):
            raise OSError("stop")
        original_rename(spark, source, target)

    monkeypatch.setattr(storage, "rename", fail_last_rename)
    with pytest.raises(OSError, match="stop"):
        new_df = make_key_value_df(spark, c="new")
        publishing.publish(spark, {"first": new_df, "second": new_df}, base)
    assert read_published_tables(spark, base) == before


def list_csv_folders(base_dir):
    return {
        file.relative_to(base_dir).parts[0] for file in Path(base_dir).rglob("*.csv")
    }


def test_replaced_versions_are_deleted_unless_written_by_another_run(
    spark, base, monkeypatch
):
    tables = dict.fromkeys(["first", "second"], make_key_value_df(spark, c="new"))
    publishing.publish(spark, tables, base)
    assert list_csv_folders(base) == {"first", "second"}
    monkeypatch.setattr(publishing, "_own_files", {})
    publishing.publish(spark, tables, base)
    assert list_csv_folders(base) == {"first", "second", "_replaced"}


@pytest.mark.parametrize("n_renames", range(5))
def test_crash_between_renames_keeps_reads_consistent_and_recovers_on_next_publish(
    spark, base, monkeypatch, n_renames
):
    original_rename = storage.rename
    remaining_renames = iter(range(n_renames))

    def rename_or_crash(*args):
        if next(remaining_renames, None) is None:
            raise SystemExit
        original_rename(*args)

    before = read_published_tables(spark, base)
    new_df = make_key_value_df(spark, c="new")
    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(storage, "rename", rename_or_crash)
        publishing.publish(spark, {"first": new_df, "second": new_df}, base)
    # The first rename moves the commit marker into place, which commits the release.
    expected = [[("c", "new")]] * 2 if n_renames else before
    paths = (
        publishing.resolve_published_path(spark, base, name)
        for name in ("first", "second")
    )
    assert [collect_key_values(read_csv(spark, path)) for path in paths] == expected
    publishing.publish(spark, {"third": new_df}, base)
    assert read_published_tables(spark, base) == expected


def test_scratch_context_deletes_only_its_own_intermediate_tables(spark, tmp_path):
    def materialize_table():
        return storage.materialize(spark.range(3))

    existing_df = materialize_table()
    with storage.scratch():
        output_df = storage.store(spark.range(3), str(tmp_path))
        scratch_dfs = [
            materialize_table(),
            *run_in_parallel(spark, materialize_table, materialize_table),
        ]
        storage.release(output_df, existing_df.select("id"))
    assert not any(storage.exists(spark, df.inputFiles()[0]) for df in scratch_dfs)
    assert existing_df.count() == output_df.count() == 3


@pytest.mark.parametrize(
    ("job", "n_left"), [(converged_rating_biases, 2), (stream_movie_votes, 1)]
)
def test_job_retains_only_result_tables(spark, awkward_dir, tmp_path, job, n_left):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(storage.CHECKPOINT_DIR_KEY, str(tmp_path))
    assert job(session, awkward_dir).collect()
    assert (
        len(storage.list_names(session, storage.get_app_checkpoint_dir(session)))
        == n_left
    )
