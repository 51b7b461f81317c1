"""Tests for the table store: atomic commits, merges, key lookups and external sources."""

from functools import partial
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from reelrank import tables
from reelrank.operators.changes import fold_by_key
from reelrank.plans.upkeep import compact_tables_if_needed
from reelrank.sources.connectors import FileCollectionStore, export_table, import_table
from reelrank.sources.manifest import ConcurrentWriteError
from reelrank.sources.store import StaleTableError, Store, Table
from reelrank.sources.views import run_sql_with_views
from tests.support import assert_same_rows, make_df, collect_rows, settings

SCHEMA = "id bigint, value string"
LOG_TABLE = Table("log", SCHEMA, starts_empty=True)
KEYED_TABLE = Table("keyed", SCHEMA, partial(fold_by_key, key=["id"]), lookup_key="id")
DERIVED_TABLE = Table("derived", SCHEMA, KEYED_TABLE.fold, sources=(KEYED_TABLE,))


@pytest.fixture
def root(tmp_path) -> str:
    return str(tmp_path / "root")


def test_replace_overwrites_all_rows_without_affecting_existing_readers(spark, root):
    store = Store(spark, root)
    snapshot_df = store.replace(
        KEYED_TABLE, make_df(spark, [(1, "a"), (2, "b")], SCHEMA)
    )
    store.commit(KEYED_TABLE.replace(make_df(spark, [(2, None)], SCHEMA)))
    assert collect_rows(Store(spark, root).read(KEYED_TABLE)) == [(2, None)]
    assert_same_rows(snapshot_df, [(1, "a"), (2, "b")])
    assert [Path(directory).exists() for directory in store.unused_folders()] == [True]


def test_commit_is_atomic_when_one_write_fails(spark, root):
    store = Store(spark, root)
    df = make_df(spark, [(1, "a")], SCHEMA)
    store.commit(KEYED_TABLE.replace(df), marks={"job": 1})
    failing_df = spark.range(3).selectExpr("id", "string(raise_error('stop')) AS value")
    with pytest.raises((PySparkException, Py4JJavaError), match="stop"):
        store.commit(
            LOG_TABLE.append(df), KEYED_TABLE.replace(failing_df), marks={"job": 2}
        )
    reopened_store = Store(spark, root)
    assert (
        collect_rows(reopened_store.read(KEYED_TABLE)),
        collect_rows(reopened_store.read(LOG_TABLE)),
        reopened_store.mark("job"),
    ) == ([(1, "a")], [], 1)


def test_changes_merge_in_commit_order_and_survive_compaction(spark, root):
    store = Store(spark, root)
    store.commit(
        KEYED_TABLE.replace(make_df(spark, [(1, "a"), (2, "b"), (3, "c")], SCHEMA))
    )
    for changes in (
        [(1, "x", False), (2, None, True), (3, None, True)],
        [(1, "y", False), (3, "back", False)],
    ):
        store.commit(
            KEYED_TABLE.merge(make_df(spark, changes, f"{SCHEMA}, removed boolean"))
        )
    assert_same_rows(store.read(KEYED_TABLE), [(1, "y"), (3, "back")])
    assert_same_rows(
        store.read(KEYED_TABLE, make_df(spark, [(2,), (3,)], "id bigint")),
        [(3, "back")],
    )
    store.compact(KEYED_TABLE)
    assert_same_rows(
        store.history(KEYED_TABLE), [(1, "y", False, None), (3, "back", False, None)]
    )


def test_maintenance_compacts_many_appends_into_one_directory(spark, root):
    store = Store(spark, root)
    table = tables.RATING_LOG
    for index in range(13):
        store.commit(table.append(make_df(spark, [(index, "x")], table.schema)))
    assert (
        compact_tables_if_needed(store),
        compact_tables_if_needed(store, many_folders=13),
    ) == ([], [table.name])
    assert_same_rows(
        Store(spark, root).read(table), [(index, "x") for index in range(13)]
    )
    assert len({Path(file).parent for file in store.read(table).inputFiles()}) == 1


def test_key_lookup_scan_stays_bounded_when_table_grows_tenfold(spark, root):
    def count_scanned_rows(n_rows: int) -> int:
        store = Store(spark, root)
        keys = range(7, n_rows, n_rows // 25)
        store.commit(
            KEYED_TABLE.replace(
                spark.range(n_rows)
                .selectExpr("id", "string(id) AS value")
                .repartition(3)
            )
        )
        store.compact(KEYED_TABLE)
        with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            result_df = store.read(
                KEYED_TABLE, make_df(spark, zip([*keys, -1, None]), "id int")
            )
            assert_same_rows(result_df, [(key, str(key)) for key in keys])
        return (
            result_df._jdf.queryExecution()
            .executedPlan()
            .collectLeaves()
            .head()
            .longMetric("numOutputRows")
            .value()
        )

    assert max(count_scanned_rows(100_000), count_scanned_rows(1_000_000)) <= 25 * 1_000


def test_concurrent_writers_conflict_only_on_the_same_table(spark, root):
    first_writer = Store(spark, root)
    second_writer = Store(spark, root)
    df = make_df(spark, [(1, "a")], SCHEMA)
    with first_writer.transaction() as txn:
        txn.commit(LOG_TABLE.append(df))
        second_writer.commit(KEYED_TABLE.replace(df))
        assert (
            txn.has(LOG_TABLE),
            txn.has(KEYED_TABLE),
            second_writer.has(LOG_TABLE),
        ) == (True, False, False)
    with pytest.raises(ConcurrentWriteError), first_writer.transaction() as txn:
        txn.commit(LOG_TABLE.append(df))
        txn.commit(KEYED_TABLE.replace(df.limit(0)))
        second_writer.commit(KEYED_TABLE.merge(make_df(spark, [(1, "b")], SCHEMA)))
    assert (
        collect_rows(first_writer.read(LOG_TABLE)),
        collect_rows(first_writer.read(KEYED_TABLE)),
    ) == ([(1, "a")], [(1, "b")])


@pytest.mark.parametrize("changes_only", [False, True])
def test_compaction_does_not_conflict_with_streaming_writes(spark, root, changes_only):
    stream_store = Store(spark, root)
    maintenance_store = Store(spark, root)
    stream_store.commit(
        KEYED_TABLE.replace(make_df(spark, [(1, "a"), (2, "a"), (3, "a")], SCHEMA))
    )
    stream_store.commit(KEYED_TABLE.merge(make_df(spark, [(1, "b"), (2, "b")], SCHEMA)))
    with stream_store.transaction() as slow_batch_txn, maintenance_store.transaction() as compaction_txn:
        compaction_txn.compact(KEYED_TABLE, changes_only)
        slow_batch_txn.commit(KEYED_TABLE.merge(make_df(spark, [(2, "c")], SCHEMA)))
    with maintenance_store.transaction() as compaction_txn:
        compaction_txn.compact(KEYED_TABLE, changes_only)
        stream_store.commit(KEYED_TABLE.merge(make_df(spark, [(3, "d")], SCHEMA)))
    assert_same_rows(stream_store.read(KEYED_TABLE), [(1, "b"), (2, "c"), (3, "d")])


def test_derived_table_becomes_stale_after_source_change_but_not_compaction(
    spark, root
):
    store = Store(spark, root)
    df = make_df(spark, [(1, "a")], SCHEMA)
    with pytest.raises(StaleTableError, match="not been published"):
        store.read_current(DERIVED_TABLE)
    store.commit(KEYED_TABLE.replace(df), DERIVED_TABLE.replace(df))
    store.compact(KEYED_TABLE)
    assert store.is_current(DERIVED_TABLE)
    store.commit(KEYED_TABLE.merge(df))
    with pytest.raises(StaleTableError, match="older"):
        store.read_current(DERIVED_TABLE)
    with pytest.raises(StaleTableError, match="rebuilt"):
        store.commit(DERIVED_TABLE.merge(df))


def test_invalid_operations_raise_errors(spark, root):
    store = Store(spark, root)
    empty_df = make_df(spark, [], SCHEMA)
    with pytest.raises(FileNotFoundError, match="no table keyed"):
        store.read(KEYED_TABLE)
    with pytest.raises(ValueError, match="one write per table"):
        store.commit(LOG_TABLE.append(empty_df), LOG_TABLE.append(empty_df))
    with pytest.raises(ValueError, match="merged"):
        KEYED_TABLE.append(empty_df)
    with pytest.raises(ValueError, match="no rule"):
        LOG_TABLE.merge(empty_df)


@pytest.mark.parametrize("format", ["json", "parquet"])
def test_collection_overwrite_is_opt_in_and_deletes_only_versions_from_this_run(
    spark, tmp_path, format
):
    df = make_df(spark, [(1, ""), (2, None)], SCHEMA)
    external_store = FileCollectionStore(spark, str(tmp_path), format)
    FileCollectionStore(spark, str(tmp_path), format).write(
        {"ours": df.limit(1), "other": df}
    )
    with pytest.raises(FileExistsError, match="choose to replace"):
        external_store.write({"ours": df})
    (tmp_path / "ours/edition-00000002").mkdir()
    assert external_store.read("ours", SCHEMA).count() == 1
    for replacement_df in (df, df.limit(0)):
        external_store.write({"ours": replacement_df}, replace=True)
        assert_same_rows(external_store.read("ours", SCHEMA), replacement_df)
    assert_same_rows(external_store.read("other", SCHEMA), df)
    assert sorted(path.name[-1] for path in (tmp_path / "ours").iterdir()) == [
        "1",
        "2",
        "4",
    ]


def test_import_ignores_document_fields_not_in_schema(spark, root, tmp_path):
    documents_path = tmp_path / "documents.json"
    documents_path.write_text(
        '{"_id": {"oid": "a1"}, "id": 9007199254740993, "value": ""}\n{"id": 2}\n'
    )
    store = Store(spark, root)
    import_table(store, KEYED_TABLE, "json", {"path": str(documents_path)})
    assert_same_rows(store.read(KEYED_TABLE), [(2**53 + 1, ""), (2, None)])


def test_sql_statements_chain_without_modifying_session_temp_views(spark):
    spark.range(1).createOrReplaceTempView("numbers")
    statements = {
        "doubled": "SELECT 2 * id AS id FROM numbers -- twice",
        "report": "WITH large AS (SELECT * FROM doubled WHERE id > 2) SELECT id, '{x}' FROM large ORDER BY id DESC;",
    }
    assert collect_rows(
        run_sql_with_views(spark, {"numbers": spark.range(4)}, statements)
    ) == [(6, "{x}"), (4, "{x}")]
    assert spark.table("numbers").count() == 1
    assert not spark.catalog.tableExists("doubled")
