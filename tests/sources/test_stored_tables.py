from dataclasses import replace

import pytest

from tablecraft.sources import history, keyed_table
from tablecraft.sources.keyed_table import KeyedTable
from tests.support import NAN, assert_rows, get_physical_plan, session_settings

SCHEMA = "key int, value double"


@pytest.fixture
def stored(spark, tmp_path):
    return KeyedTable(spark, f"{tmp_path}/a table", SCHEMA, ["key"])


def test_read_returns_latest_row_per_key(stored, table):
    assert stored.read().collect() == []
    stored.upsert(table([(1, 1.0), (2, 2.0), (None, 3.0)], SCHEMA))
    stored.upsert(
        table([(None, 4.0), (5, None)], SCHEMA), deleted_keys=table([(2,)], "key int")
    )
    assert_rows(stored.read(), [(1, 1.0), (None, 4.0), (5, None)])
    assert_rows(stored.read(matching=table([(None,), (2,)], "key int")), [(None, 4.0)])


def test_filtered_read_prunes_partitions(spark, table, tmp_path):
    partitioned_table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["key"], partition="key"
    )
    assert partitioned_table.upsert(table([], SCHEMA)).collect() == []
    partitioned_table.upsert(table([(1, 1.0), (2, 2.0), (None, 3.0)], SCHEMA))
    partitioned_table.upsert(table([(1, 4.0)], SCHEMA))
    for pruned_file in tmp_path.glob("*/key=2/*.parquet"):
        pruned_file.write_text("deliberately corrupted for the test")
    assert_rows(
        partitioned_table.read(matching=table([(1,), (None,)], "key int")),
        [(1, 4.0), (None, 3.0)],
    )
    assert_rows(partitioned_table.read().filter("key < 2"), [(1, 4.0)])


def test_write_interrupted_before_commit_marker_is_not_visible(
    stored, table, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    stored.upsert(table([(1, 1.0)], SCHEMA))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(keyed_table, "touch", raise_interrupted)
        stored.upsert(table([(1, 2.0), (2, 2.0)], SCHEMA))
    stored.upsert(table([(3, 3.0)], SCHEMA))
    assert_rows(stored.read(), [(1, 1.0), (3, 3.0)])
    assert len(stored.obsolete_folders()) == 1


def test_snapshot_compacts_batches_without_changing_rows(stored, table, monkeypatch):
    monkeypatch.setattr(keyed_table, "MAX_BATCHES_PER_READ", 2)
    stored.upsert(table([(1, 1.0), (2, 1.0)], SCHEMA))
    stored.upsert(table([(3, 2.0)], SCHEMA), deleted_keys=table([(1,)], "key int"))
    stored.upsert(table([(3, 3.0)], SCHEMA))
    assert_rows(stored.read(), [(2, 1.0), (3, 3.0)])
    assert len(stored.obsolete_folders()) == 2


def test_append_inserts_new_keys_without_updating_existing_rows(stored, table):
    assert history.append_new_rows(stored, table([(2, 1.0)], SCHEMA)) == 1
    source_df = table([(1, 9.0), (2, 9.0), (3, 9.0)], SCHEMA)
    assert [history.append_new_rows(stored, source_df) for _ in range(2)] == [2, 0]
    assert_rows(stored.read(), [(1, 9.0), (2, 1.0), (3, 9.0)])


@pytest.fixture
def bucketed(spark, tmp_path, many_slices):
    schema = "season int, key long, value double"
    keys = ["season", "key"]
    return KeyedTable(
        spark, f"{tmp_path}/it's", schema, keys, "season", True, bucketed=True
    )


def test_anti_join_does_not_shuffle_bucketed_history(bucketed, table):
    rows = [(season, key, 1.0) for key in (None, *range(30)) for season in (None, 1, 2)]
    for num_rows in (10, 50, 50):
        history.append_new_rows(bucketed, table(rows[:num_rows], bucketed.schema))
    unmatched_df = bucketed.match(table(rows, bucketed.schema), "left_anti")
    assert_rows(unmatched_df, rows[50:])
    assert_rows(bucketed.read(), rows[:50])
    source_plan, stored_plan = get_physical_plan(unmatched_df).split("LocalTableScan")
    assert "Exchange" in source_plan
    assert "Exchange" not in stored_plan and "Bucketed: true" in stored_plan


def test_bucket_count_survives_catalog_drop_and_changes_only_on_snapshot(
    spark, bucketed, table, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_BATCHES_PER_READ", 2)
    source_df = table([(1, key, 1.0) for key in range(30)], bucketed.schema)
    for step, (configured_buckets, expected_buckets) in enumerate(
        [(3, 3), (5, 3), (5, 5)], start=1
    ):
        with session_settings(
            spark, {keyed_table.HISTORY_BUCKETS_SETTING: configured_buckets}
        ):
            assert (
                history.append_new_rows(
                    bucketed, source_df.filter(f"key < {10 * step}")
                )
                == 10
            )
        for catalog_table in spark.sql("SHOW TABLES LIKE 'bucketed_*'").collect():
            spark.sql(f"DROP TABLE {catalog_table.tableName}")
        matched_df = bucketed.match(source_df, "left_semi")
        assert (
            matched_df.count() == 10 * step
            and f"{expected_buckets} out of {expected_buckets}"
            in get_physical_plan(matched_df)
        )


def test_unbucketed_history_is_migrated_to_buckets(bucketed, table):
    source_df = table([(1, 1, 1.0), (1, 2, 2.0)], bucketed.schema)
    replace(bucketed, bucketed=False).upsert(source_df.filter("key = 1"))
    assert history.append_new_rows(bucketed, source_df) == 1
    matched_df = bucketed.match(source_df, "left_semi")
    assert matched_df.count() == 2 and "Bucketed: true" in get_physical_plan(matched_df)


def test_append_ignores_uncommitted_bucketed_batch(bucketed, table, monkeypatch):
    source_df = table([(1, 1, 1.0), (1, 2, 2.0)], bucketed.schema)
    bucketed.upsert(source_df.filter("key = 1"))
    with monkeypatch.context() as patch:
        patch.setattr(keyed_table, "touch", lambda *_: None)
        bucketed.upsert(source_df.filter("key = 2"))
    assert history.append_new_rows(bucketed, source_df) == 1
    assert_rows(bucketed.read(), source_df)


def test_replace_rows_writes_only_changed_rows(stored, table):
    stored.upsert(table([(1, NAN), (2, None), (3, 3.0), (4, 4.0)], SCHEMA))
    new_df = table([(1, NAN), (2, None), (3, None), (5, 5.0)], SCHEMA)
    assert history.replace_rows(stored, stored.read(), new_df) == (1, 1, 1)
    assert history.replace_rows(stored, stored.read(), new_df) == (0, 0, 0)
    assert_rows(stored.read(), new_df)


def test_all_rows_are_above_high_watermark_of_empty_history(spark):
    df = spark.range(4)
    assert_rows(
        df.filter(history.is_above_high_watermark(spark.range(3), "id")), [(3,)]
    )
    assert_rows(df.filter(history.is_above_high_watermark(spark.range(0), "id")), df)
