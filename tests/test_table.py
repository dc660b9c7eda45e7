from datetime import date
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException

from spokehouse.sources import layouts
from spokehouse.sources.folder import Folder
from spokehouse.sources.layouts import (
    DailyLog,
    HistoryTable,
    KeyedTable,
    PartitionedTable,
)
from spokehouse.sources.scratch import create_scratch_folder
from spokehouse.sources.table import Table
from tests.builders import make_df, march, outage, values


def make_changes(spark, *rows):
    return make_df(spark, "id string, value int, _is_update boolean", rows).coalesce(1)


@pytest.fixture
def table(spark, tmp_path) -> KeyedTable:
    return KeyedTable(
        spark,
        str(tmp_path / "a layer, too" / "things"),
        make_changes(spark).drop("_is_update").schema,
        "id",
    )


def test_upsert_replaces_by_key_with_snapshot_isolation(spark, table):
    assert table.read().count() == 0
    table.upsert(
        make_changes(spark, ("a", 1, False), (None, 1, False), ("b", 1, False))
    )
    snapshot_df = table.read()
    assert table.upsert(
        make_changes(spark, ("a", 2, True), (None, 2, True), ("c", 2, False))
    ) == {"rows": 3, "updated": 2}
    table.upsert(make_changes(spark, ("a", 3, True)))

    assert values(table.read(), "id", "value") == [
        (None, 2),
        ("a", 3),
        ("b", 1),
        ("c", 2),
    ]
    assert values(table.read(after=1), "id", "value") == [(None, 2), ("a", 3), ("c", 2)]
    assert values(snapshot_df, "value") == [1, 1, 1]


def test_replace_supersedes_earlier_commits_without_deleting_them(spark, table):
    table.append(make_changes(spark, ("a", 1, False)))
    table.replace(table.read().selectExpr("id", "value + 1 AS value"))
    assert values(table.read(), "id", "value") == [("a", 2)]
    assert [Path(folder).is_dir() for folder in table.superseded_folders()] == [True]


def test_commit_with_latest_source_offset_is_not_eligible_for_expiry(
    spark, table, tmp_path
):
    source = Table(spark, str(tmp_path / "raw" / "things"), table.schema)
    for _ in range(2):
        source.append(make_changes(spark, ("a", 1, False)))
        table.append(make_changes(spark), source.position_label())
    table.replace(table.read())

    assert table.covers(source.name) == 2
    assert table.superseded_folders() == [
        f"{table.path}/{table.commits()[0].folder_name}"
    ]


def test_failed_or_empty_write_leaves_no_files(spark, table):
    failing_df = spark.range(4, numPartitions=1).selectExpr(
        "'a' AS id", "if(id < 3, 1, raise_error('made up')) AS value"
    )
    with pytest.raises(PySparkException, match="made up"):
        table.append(failing_df)
    assert table.append(make_changes(spark)) == {"rows": 0}
    assert list(Path(table.path).iterdir()) == []


def test_retried_task_output_is_written_and_counted_once(spark, table):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of the executor")

    df = spark.range(100, numPartitions=2).selectExpr("string(id) AS id", "1 AS value")
    assert table.append(df.mapInArrow(fail_first_attempt, df.schema)) == {"rows": 100}
    assert table.read().count() == 100


def test_compaction_preserves_concurrent_write(spark, table):
    def upsert_during_compaction(df):
        table.upsert(make_changes(spark, ("a", 3, True), ("c", 3, False)))
        return df

    table.upsert(make_changes(spark, ("a", 1, False), ("b", 1, False)))
    table.upsert(make_changes(spark, ("b", 2, True)))
    assert table.compact(upsert_during_compaction) == 2
    assert values(table.read(), "id", "value") == [("a", 3), ("b", 2), ("c", 3)]
    assert values(table.read(after=2), "id") == ["a", "c"]


def test_history_table_replaces_open_rows_even_when_update_has_none(spark, tmp_path):
    df = make_df(spark, "id string, is_open boolean", [("a", True), ("b", False)])
    table = HistoryTable(spark, str(tmp_path / "history"), df.schema, "is_open")
    table.advance(df, based_on=0)
    table.advance(make_df(spark, df.schema, [("a", False)]), based_on=1)
    assert values(table.read(), "id", "is_open") == [("a", False), ("b", False)]


def test_daily_log_add_is_idempotent_and_avoids_file_listing(
    spark, table, tmp_path, monkeypatch
):
    log = DailyLog(spark, str(tmp_path / "log"), table.schema)
    with monkeypatch.context() as patch:
        patch.setattr(Folder, "glob", outage)
        for day, name in [(1, "a"), (1, "a"), (2, "a"), (2, "b"), (3, "c")]:
            patch.setattr(layouts, "utc_now", partial(march, day))
            log.add({"id": name, "value": day}, name, first_tried=march(1).date())
    assert log.gather(before=march(3).date()) == 2
    assert values(log.read(), "id", "value") == [("a", 1), ("b", 2), ("c", 3)]
    assert [Path(folder).name for folder in log.superseded_folders()] == [
        "day=20250301",
        "day=20250302",
    ]


def test_overwrite_replaces_only_specified_date_partitions(spark, tmp_path):
    day1, day2, day3 = (date(2025, 3, day) for day in (1, 2, 3))
    df = make_df(
        spark,
        "snapshot_date date, value int",
        [(day1, 1), (day2, 1), (day2, 1), (day3, 1)],
    )
    table = PartitionedTable(
        spark, str(tmp_path / "analytics" / "daily"), df.schema, "snapshot_date"
    )
    table.overwrite(df, [day1, day2, day3])
    table.overwrite(make_df(spark, df.schema, [(day3, 2)]), [day2, day3])

    assert values(table.read(), "snapshot_date", "value") == [(day1, 1), (day3, 2)]
    assert values(table.latest(), "value") == [2]
    assert [Path(folder).name[-10:] for folder in table.superseded_folders()] == [
        str(day2),
        str(day3),
    ]
    table.overwrite(df.limit(0), [day1])
    assert len(table.superseded_folders()) == 1


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    folder = create_scratch_folder(spark)
    assert folder != create_scratch_folder(spark)
    if checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None):
        assert folder.startswith(checkpoint_dir)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(sparkContext=context, conf={}))
