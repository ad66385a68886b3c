from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from assaylake import StudyStore, workspace
from assaylake.errors import ConcurrentUpdate, StudyNotFound
from assaylake.schema import LAYER_TABLES, MEASUREMENTS, SAMPLES, STUDY_TABLES, VISITS
from assaylake.workspace import SHARED_FOLDER_KEY, get_shared_folder
from tests.comparison import physical_plan, collect_sorted_tuples
from tests.made_up import make_sample_rows, make_table_df


def commit(store: StudyStore, operation: str, table, rows) -> None:
    with store.transaction() as transaction:
        getattr(transaction, operation)(table, make_table_df(store.spark, table, rows))


def test_new_study_has_empty_tables_with_expected_schemas(store):
    tables = store.snapshot().study().tables()
    assert {name: dict(df.dtypes) for name, df in tables.items()} == {
        t.name: t.columns for t in STUDY_TABLES
    }
    assert all(df.isEmpty() for df in tables.values())


def test_create_is_idempotent(spark, store):
    commit(store, "append", SAMPLES, make_sample_rows(["A-01"]))
    reopened = StudyStore.create(spark, store.location)
    assert reopened.snapshot().version == 1 and collect_sorted_tuples(
        reopened.read(SAMPLES)
    ) == [("A-01", "A", "01")]


def test_snapshot_raises_if_study_does_not_exist(spark, tmp_path):
    with pytest.raises(StudyNotFound):
        StudyStore(spark, str(tmp_path)).snapshot()


def test_append_rejects_column_type_mismatch(spark, store):
    visits_df = make_table_df(spark, VISITS, [("01", "A")]).withColumn(
        "visit_id", F.col("visit_id").cast("int")
    )
    with pytest.raises(
        ValueError, match="visit_id string"
    ), store.transaction() as transaction:
        transaction.append(VISITS, visits_df)


@pytest.mark.parametrize(
    "ending, folders_left",
    [(OSError, 0), (KeyboardInterrupt, 1)],
    ids=["failed", "killed"],
)
def test_uncommitted_writes_are_not_visible(spark, store, ending, folders_left):
    with pytest.raises(ending), store.transaction() as transaction:
        transaction.append(
            SAMPLES, make_table_df(spark, SAMPLES, make_sample_rows(["A-01"]))
        )
        assert store.read(SAMPLES).isEmpty()
        raise ending
    assert store.read(SAMPLES).isEmpty()
    assert [Path(folder).exists() for folder in store.unused_folders()] == [
        True
    ] * folders_left


def test_concurrent_appends_conflict_only_if_read_set_changed(spark, store):
    with pytest.raises(
        ConcurrentUpdate, match="samples"
    ), store.transaction() as slow_txn:
        slow_txn.append(VISITS, slow_txn.read(SAMPLES))
        commit(store, "append", SAMPLES, make_sample_rows(["FAST-01"]))
    with store.transaction() as slow_txn:
        slow_txn.append(
            SAMPLES, make_table_df(spark, SAMPLES, make_sample_rows(["SLOW-01"]))
        )
        commit(store, "append", SAMPLES, make_sample_rows(["FAST-02"]))
    assert collect_sorted_tuples(store.read(SAMPLES)) == make_sample_rows(
        ["FAST-01", "FAST-02", "SLOW-01"]
    )
    assert not store.unused_folders()


def test_conflicting_overwrite_fails_instead_of_appending(spark, store):
    commit(store, "append", SAMPLES, make_sample_rows(["OLD-01"]))
    with pytest.raises(ConcurrentUpdate), store.transaction(afresh=True) as slow_txn:
        slow_txn.append(
            SAMPLES, make_table_df(spark, SAMPLES, make_sample_rows(["NEW-01"]))
        )
        commit(store, "append", VISITS, [("01", "OLD")])
    assert collect_sorted_tuples(store.read(SAMPLES)) == make_sample_rows(["OLD-01"])


def test_concurrent_job_runs_cannot_commit_same_step(store):
    with pytest.raises(
        ConcurrentUpdate, match="job"
    ), store.transaction() as slow_txn, store.transaction() as fast_txn:
        slow_txn.mark("job", 1)
        fast_txn.mark("job", 1)


def test_upsert_replaces_only_earlier_rows_with_matching_keys_and_survives_compaction(
    store,
):
    initial_rows = [
        ("proteome", "A-1", "x", 1.0),
        ("proteome", "A-1", "y", 1.0),
        ("metabolome", "A-1", "x", 1.0),
    ]
    commit(store, "append", MEASUREMENTS, initial_rows)
    commit(
        store,
        "upsert",
        MEASUREMENTS,
        [("proteome", "A-1", "x", 2.0), ("proteome", "B-1", "x", 2.0)],
    )
    commit(store, "upsert", MEASUREMENTS, [("proteome", "B-1", "z", None)] * 2)
    commit(store, "append", MEASUREMENTS, [("proteome", "A-1", "x", 4.0)])
    expected = [
        initial_rows[2],
        ("proteome", "A-1", "x", 2.0),
        ("proteome", "A-1", "x", 4.0),
    ]
    expected += [("proteome", "B-1", "z", None)] * 2
    assert collect_sorted_tuples(store.read(MEASUREMENTS)) == expected
    store.compact(MEASUREMENTS)
    assert collect_sorted_tuples(store.read(MEASUREMENTS)) == expected
    assert "Join" not in physical_plan(store.read(MEASUREMENTS))
    assert collect_sorted_tuples(
        store.snapshot(version=1).read(MEASUREMENTS)
    ) == sorted(initial_rows)


def test_compaction_sorts_by_entity_and_deduplicates_table_arguments(store):
    rows = [
        ("proteome", f"S{sample}-1", f"P{entity}", 1.0)
        for sample in range(40)
        for entity in range(5)
    ]
    commit(store, "append", MEASUREMENTS, rows)
    store.compact(MEASUREMENTS, store.snapshot().table("proteome"))
    assert collect_sorted_tuples(store.read(MEASUREMENTS)) == sorted(rows)
    ids_per_file = [
        pq.read_table(file)["entity_id"].to_pylist()
        for file in store.read(MEASUREMENTS).inputFiles()
    ]
    assert sum(map(len, ids_per_file)) == len(rows) and all(
        ids == sorted(ids) for ids in ids_per_file
    )


def test_layer_view_reads_only_its_partition(spark, store):
    commit(
        store,
        "append",
        MEASUREMENTS,
        [(table.name, "A-1", "x", 1.0) for table in LAYER_TABLES],
    )
    store.snapshot().study().register_views()
    files = spark.sql("SELECT * FROM proteome").inputFiles()
    assert files and all("layer=proteome" in file for file in files)


def test_materialize_is_idempotent(spark):
    materialized_df = workspace.materialize(spark.range(3))
    assert workspace.materialize(materialized_df) is materialized_df
    assert workspace.materialize(materialized_df.where("id > 0")).count() == 2


def test_only_intermediate_tables_are_discarded_from_the_shared_folder(
    spark, monkeypatch
):
    monkeypatch.setattr(workspace, "_materialized", {})
    scratch_store = StudyStore.scratch(spark)
    intermediate_file = workspace.materialize(spark.range(1)).inputFiles()[0]
    assert scratch_store.files.exists(intermediate_file)
    workspace.discard_intermediate_tables()
    assert scratch_store.exists() and not scratch_store.files.exists(intermediate_file)


def fake_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_cluster_uses_configured_shared_folder_without_local_fallback():
    assert (
        get_shared_folder(fake_cluster_session({SHARED_FOLDER_KEY: "hdfs:///shared"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_KEY):
        get_shared_folder(fake_cluster_session({}))


def test_append_conflicts_with_concurrent_upserts(spark, store):
    commit(store, "append", MEASUREMENTS, [("proteome", "A-1", "X", 1.0)])
    with pytest.raises(ConcurrentUpdate), store.transaction() as slow_txn:
        slow_txn.append(
            MEASUREMENTS,
            make_table_df(spark, MEASUREMENTS, [("proteome", "A-1", "Y", 9.0)]),
        )
        for value in (2.0, 3.0):
            commit(store, "upsert", MEASUREMENTS, [("proteome", "A-1", "X", value)])


def test_materialize_and_release_deletes_intermediate_files_and_keeps_source(
    spark, tmp_path
):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    source_df = spark.read.parquet(str(tmp_path / "given"))
    first_df = workspace.materialize_and_release(source_df, source_df.where("id > 0"))
    files = [Path(uri.removeprefix("file:")) for uri in first_df.inputFiles()]
    second_df = workspace.materialize_and_release(first_df, first_df.where("id > 1"))
    assert (
        (source_df.count(), second_df.count()) == (3, 1)
        and files
        and not any(file.exists() for file in files)
    )
