import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from linkloom.errors import LinkloomError, OutputExistsError
from linkloom.sources import scratch, versioned
from linkloom.sources.folders import write_table
from linkloom.sources.scratch import (
    AppendOnlyTable,
    IterationState,
    materialize,
    scratch_scope,
)
from linkloom.sources.versioned import VersionedTable
from tests.builders import read_folder_contents, write_files, make_dataframe, rows

SCHEMA = "key string, value bigint"


@pytest.fixture
def own_folder_session(session, tmp_path):
    """Return a new session that uses the test's ``tmp_path`` as its shared checkpoint directory."""
    isolated_session = session.newSession()
    isolated_session.conf.set(
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false"
    )
    isolated_session.conf.set(scratch.CHECKPOINT_SETTING, str(tmp_path))
    return isolated_session


def test_scratch_scope_uses_checkpoint_dir_and_deletes_only_its_own_files(
    own_folder_session, tmp_path
):
    (tmp_path / "of another job").write_text("kept")
    with scratch_scope(own_folder_session):
        materialized = materialize(own_folder_session.range(5))
        assert materialized.count() == 5 and all(
            str(tmp_path) in path for path in materialized.inputFiles()
        )
    assert list(read_folder_contents(tmp_path).values()) == [b"kept"]


def test_write_table_accepts_empty_dir_and_rejects_dir_with_unrelated_files(
    spark, tmp_path
):
    assert write_table(spark.range(3), write_files(tmp_path / "empty")).count() == 3
    with pytest.raises(OutputExistsError, match="holds other files"):
        write_table(spark.range(3), write_files(tmp_path / "home", letter="precious"))
    assert read_folder_contents(tmp_path / "home") == {
        tmp_path / "home" / "letter": b"precious"
    }


def test_iteration_state_keeps_only_latest_checkpoint(own_folder_session, tmp_path):
    state = IterationState(own_folder_session.range(4), total=F.sum("id"))
    for _ in range(3):
        state.advance(state.rows.select((2 * col("id")).alias("id")))
    assert state.measured == {"total": 48}
    assert len(list(tmp_path.rglob("loop-*"))) == 1


def test_metrics_fall_back_to_stored_table_on_observation_timeout(spark, monkeypatch):
    monkeypatch.setattr(scratch, "OBSERVATION_PATIENCE_SECONDS", 0)
    assert IterationState(spark.range(4), total=F.sum("id")).measured == {"total": 6}


def test_materialize_requires_checkpoint_dir_on_cluster(
    own_folder_session, monkeypatch
):
    own_folder_session.conf.set(scratch.CHECKPOINT_SETTING, "")
    monkeypatch.setattr(own_folder_session.sparkContext, "master", "yarn")
    monkeypatch.setattr(
        own_folder_session.sparkContext, "getCheckpointDir", lambda: None
    )
    with pytest.raises(LinkloomError, match="every executor can reach"):
        materialize(own_folder_session.range(1))


def test_append_only_table_keeps_all_rows_after_compaction(spark, monkeypatch):
    monkeypatch.setattr(scratch, "PARTS_PER_SCAN", 2)
    table = AppendOnlyTable()
    for start in range(0, 8, 2):
        table.add(spark.range(start, start + 2))
    assert (table.count, rows(table.rows)) == (8, list(zip(range(8))))


def test_versioned_table_upserts_deletes_and_compacts_into_snapshots(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "CHANGES_PER_SNAPSHOT", 2)
    table, expected, history = (
        VersionedTable(spark, str(tmp_path), SCHEMA, ["key"]),
        {},
        [],
    )
    for version, (upsert_keys, delete_keys) in enumerate(
        [("ab", "z"), ("bc", "a"), ("a", "ac"), ("d", "b"), ("b", "d")]
    ):
        history.append(sorted(expected.items()))
        batch = dict.fromkeys(upsert_keys, version)
        table.commit(
            version,
            make_dataframe(spark, batch.items(), SCHEMA),
            make_dataframe(spark, zip(delete_keys), "key string"),
        )
        expected = {
            key: value for key, value in expected.items() if key not in delete_keys
        } | batch
    assert rows(table.read()) == sorted(expected.items())
    assert [rows(table.read(before=version)) for version in range(5)] == history
    assert [path.name for path in tmp_path.glob("*-snapshot")] == [
        "0000000003-snapshot"
    ]


def test_version_commits_are_idempotent_and_atomic(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    table.commit(1, make_dataframe(spark, [("a", 1)], SCHEMA))
    write_files(tmp_path / "0000000002-changes", **{"part-0.parquet": "half written"})
    assert (table.latest_version(), rows(table.read())) == (1, [("a", 1)])
    for _ in range(2):
        table.commit(2, make_dataframe(spark, [("a", 2)], SCHEMA))
    assert rows(table.read()) == [("a", 1), ("a", 2)]
