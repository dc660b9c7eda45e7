"""Scalability tests for large and skewed data, covering query plans and hot key distribution."""

import re
from dataclasses import replace
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    count,
    expr,
    input_file_name,
    spark_partition_id,
    udf,
)

from spokehouse import schemas
from spokehouse.analytics import integrity, kpis, reports
from spokehouse.analytics.star import ReplayedStarSchema, StoredStarSchema
from spokehouse.domains import (
    BIKES,
    CHECKED_FOREIGN_KEYS,
    DIM_BIKE,
    DOMAINS,
    FOREIGN_KEYS,
    RENTALS,
)
from spokehouse.functions.casts import split_part_sql
from spokehouse.operators import batch as batch_module
from spokehouse.operators.batch import Batch, BatchProfile, measure
from spokehouse.operators.dedup import ROWS_PER_TASK, get_latest_with_delivery_count
from spokehouse.operators.facts import started_on, join_dimension_versions
from spokehouse.operators.joins import join_as_of, join_on_id, prefilter_by_id_ranges
from spokehouse.operators.validation import (
    check_references,
    get_first_valid_updates,
    get_rows_to_upsert,
    validate,
)
from spokehouse.plans.curate import curate_batch, curate_loads, curate_validated
from spokehouse.plans.maintenance import repair_late_keys
from spokehouse.plans.validate import validate_all
from spokehouse.sources.extract import Extract
from spokehouse.streaming import backfill
from tests.builders import (
    row_multiset,
    make_batch,
    bike,
    frames_by_domain,
    append_raw,
    make_df,
    march,
    rental,
    station,
    user,
    values,
)
from tests.extracts import edge_case_tables


@pytest.fixture
def plan_of(capsys, set_conf):
    set_conf("spark.sql.maxMetadataStringLength", 10_000)

    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def even_star(spark, sample_data) -> ReplayedStarSchema:
    """Return a star schema with no hot keys."""
    extract = Extract(spark, str(sample_data / "sf0.001"))
    return ReplayedStarSchema(
        spark,
        [
            Batch(domain, extract.raw(domain), profile=BatchProfile())
            for domain in DOMAINS
        ],
    )


@pytest.fixture
def skewed_rentals(spark) -> DataFrame:
    """Return rentals skewed on user_id: one third are '0' and one third are null."""
    return spark.range(30_000, numPartitions=4).selectExpr(
        "string(id) AS rental_id",
        "CASE id % 3 WHEN 0 THEN '0' WHEN 1 THEN string(id % 2999) END AS user_id",
        "timestamp_seconds(id % 1000) AS _loaded_at",
    )


def test_facts_and_versions_use_one_shuffle_and_one_sort(even_star, plan_of):
    for df in (
        even_star.facts(*RENTALS.columns),
        even_star.versions(DIM_BIKE),
        validate(even_star.batches[BIKES]),
    ):
        plan = plan_of(df)
        assert (plan.count("Exchange "), plan.count("Sort [")) == (1, 1)


def test_delivery_count_sorts_once_and_is_unaffected_by_skew_handling(
    spark, even_star, plan_of
):
    plan = plan_of(get_latest_with_delivery_count(even_star.batches[RENTALS]))
    assert (plan.count("Exchange "), plan.count("Sort [")) == (1, 1)

    batch = make_batch(spark, edge_case_tables()["raw_rentals"])
    baseline_df = get_latest_with_delivery_count(
        Batch(RENTALS, batch.rows, profile=BatchProfile())
    )
    assert sum(
        values(baseline_df, "deliveries")
    ) == batch.profile.rows and batch.profile.is_hot_sql(RENTALS.id)
    for profile in (batch.profile, BatchProfile(has_unlisted_hot_ids=True)):
        assert row_multiset(
            get_latest_with_delivery_count(Batch(RENTALS, batch.rows, profile=profile))
        ) == row_multiset(baseline_df)


def test_upsert_shuffles_and_sorts_incoming_rows_once(
    spark, even_star, plan_of, set_conf, tmp_path
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    stored_df = spark.read.schema(schemas.validated(BIKES)).parquet(str(tmp_path))
    plan = plan_of(
        get_rows_to_upsert(
            validate(even_star.batches[BIKES]), stored_df, BIKES, march(1)
        )
    )
    # The second shuffle and sort are for the stored IDs.
    assert (plan.count("Exchange "), plan.count("Sort [")) == (2, 2)


def test_large_batch_overrides_session_shuffle_partitions(even_star, plan_of):
    large_batch = Batch(
        BIKES,
        even_star.batches[BIKES].rows,
        profile=BatchProfile(rows=5000 * ROWS_PER_TASK),
    )
    assert re.search(
        r"Exchange hashpartitioning\(\S+, 5000\)", plan_of(validate(large_batch))
    )


def test_report_prunes_unused_columns(even_star, plan_of):
    assert not re.search(
        "price|device_info|gps|_load_id", plan_of(reports.rentals_per_day(even_star))
    )


def test_kpi_histories_avoid_python_udfs_and_cross_joins(even_star, plan_of):
    for kpi in kpis.KPIS:
        assert not re.search(
            "Python|Cartesian|NestedLoop",
            plan_of(kpi.history(even_star, [march(1).date()])),
        )


def test_daily_snapshots_prune_fact_and_dimension_partitions(spark, warehouse, plan_of):
    curate_loads(warehouse, frames_by_domain(spark, [station(), rental()]))
    plan = plan_of(
        kpis.station_availability(StoredStarSchema(warehouse), march(2).date())
    )
    assert re.search(r"PartitionFilters: \[[^]]*start_month#\d+ = 202503", plan)
    assert re.search(r"PartitionFilters: \[[^]]*is_current", plan)
    assert "EqualTo(date_sk,20250302)" in plan


def count_wide_exchanges(df: DataFrame, capsys) -> int:
    df.explain("formatted")
    return len(re.findall(r"\) Exchange\nInput.*device_info", capsys.readouterr().out))


def test_lookups_add_no_shuffle_of_wide_rental_rows(spark, even_star, set_conf, capsys):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    rentals = even_star.batches[RENTALS]
    versions = {fk: even_star.versions(fk.dimension) for fk in FOREIGN_KEYS}
    reference_dfs = {
        fk: validate(even_star.batches[fk.domain]) for fk in CHECKED_FOREIGN_KEYS
    }
    # Both exchanges are the same shuffle on rental ID, which the lookups reuse.
    assert (
        count_wide_exchanges(
            check_references(validate(rentals), reference_dfs, rentals.profile), capsys
        )
        == 2
    )
    assert (
        count_wide_exchanges(
            join_dimension_versions(
                even_star.facts(*RENTALS.columns), versions, rentals.profile
            ),
            capsys,
        )
        == 2
    )


def test_as_of_join_scales_linearly_with_versions_per_key(spark):
    validity_exprs = (
        "timestamp_seconds(id) AS effective_from",
        "timestamp_seconds(id + 1) AS effective_to",
    )
    versions_df = spark.range(200_000).selectExpr(
        "'B' AS bike_id", "id AS version", *validity_exprs
    )
    rentals_df = spark.range(200_000).selectExpr(
        "id AS rental_id", "'B' AS bike_id", "timestamp_seconds(id + 0.5) AS time"
    )
    # Matching every rental against every version would take 40 billion comparisons.
    assert (
        join_as_of(rentals_df, {"bike_id": versions_df}, "time", BatchProfile())
        .filter("version = rental_id")
        .count()
        == 200_000
    )


def test_sequential_id_lookup_pushes_range_filters_down_to_parquet(
    spark, tmp_path, plan_of
):
    spark.range(900_000).selectExpr(
        "concat('R', nullif(id, 5) + 1000000) AS id"
    ).write.parquet(f"{tmp_path}/ids")
    stored_df = spark.read.parquet(f"{tmp_path}/ids")
    filtered_df = prefilter_by_id_ranges(
        stored_df,
        make_df(spark, "id string", [("R1899999",), ("R1010001",), ("",), (None,)]),
    )
    assert filtered_df.count() == 20_001 and "StringStartsWith(id,R189)" in plan_of(
        filtered_df
    )
    assert prefilter_by_id_ranges(stored_df, stored_df).count() == 900_000


def test_current_partition_excludes_closed_versions(spark, warehouse):
    for day in (1, 2, 3):
        curate_loads(
            warehouse,
            frames_by_domain(spark, [bike(loaded=march(day), battery_level=str(day))]),
        )
    files = [
        file
        for file in warehouse.curated[BIKES].read().inputFiles()
        if "is_current=true" in file
    ]
    assert values(spark.read.parquet(*files), "battery_level") == [3]


def test_repair_rewrites_only_affected_months_and_adds_no_join_on_read(
    spark, warehouse, plan_of
):
    rentals = [
        rental("R0", start_time="2025-01-05 08:00:00"),
        rental(end_station_id="S2"),
    ]
    curate_loads(
        warehouse,
        frames_by_domain(spark, [station(), *rentals, station("S2", march(5))]),
    )
    assert repair_late_keys(warehouse).counts.rows_processed == 1
    plan = plan_of(warehouse.facts.read().filter(started_on(march(2).date())))
    assert "Join" not in plan and re.search(
        r"PartitionFilters: \[[^]]*start_month#\d+ = 202503", plan
    )
    assert values(warehouse.facts.read(), "rental_id", "end_station_from") == [
        ("R0", march(1)),
        ("R1", march(5)),
    ]


def test_profile_detects_hot_keys_and_flags_when_limit_is_exceeded(
    spark, skewed_rentals, monkeypatch
):
    profile = measure(skewed_rentals, ["rental_id", "user_id"])
    assert (profile.rows, (profile.last_load - profile.first_load).seconds) == (
        30_000,
        999,
    )
    assert profile.is_hot_sql("rental_id") is None and not profile.has_unlisted_hot_ids
    assert set(
        values(skewed_rentals.filter(profile.is_hot_sql("user_id")), "user_id")
    ) == {None, "0"}

    monkeypatch.setattr(batch_module, "MAX_HOT_IDS", 1)
    assert measure(skewed_rentals, ["user_id"]).has_unlisted_hot_ids


def test_profile_is_deterministic(spark):
    near_hot_threshold_df = spark.range(50_000).selectExpr(
        "id % 100 AS user_id", "timestamp_seconds(0) AS _loaded_at"
    )
    assert measure(near_hot_threshold_df, ["user_id"]) == measure(
        near_hot_threshold_df, ["user_id"]
    )


def test_hot_keys_are_deduplicated_before_shuffle_without_changing_result(
    spark, plan_of
):
    batch = make_batch(spark, edge_case_tables()["raw_rentals"])
    no_skew_profile = replace(batch.profile, hot_ids={})
    expected = row_multiset(
        get_first_valid_updates(Batch(RENTALS, batch.rows, profile=no_skew_profile))
    )
    for profile in (batch.profile, replace(no_skew_profile, has_unlisted_hot_ids=True)):
        updates_df = get_first_valid_updates(
            Batch(RENTALS, batch.rows, profile=profile)
        )
        assert re.search(r"WindowGroupLimit .*Partial", plan_of(updates_df))
        assert row_multiset(updates_df) == expected


@pytest.mark.parametrize("listed", [1000, 0])
def test_joins_distribute_listed_and_unlisted_hot_keys_without_duplicates(
    spark, skewed_rentals, set_conf, monkeypatch, listed
):
    monkeypatch.setattr(batch_module, "MAX_HOT_IDS", listed)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.adaptive.enabled", False)
    set_conf("spark.sql.shuffle.partitions", 16)
    profile = measure(skewed_rentals, ["user_id"])
    # Each user has five versions, 150 seconds apart starting at second 100. The last is open-ended.
    versions_df = spark.range(15_000).selectExpr(
        "string(id DIV 5) AS user_id",
        "id % 5 AS version",
        "timestamp_seconds(100 + 150 * version) AS effective_from",
        "if(version < 4, effective_from + INTERVAL 150 SECONDS, NULL) AS effective_to",
    )
    rentals_df = skewed_rentals.selectExpr(
        "*", "3 * unix_seconds(_loaded_at) - 998 AS at", "timestamp_seconds(at) AS time"
    )
    as_of_df = join_as_of(rentals_df, {"user_id": versions_df}, "time", profile)
    joins = {
        "if(at >= 100, least((at - 100) DIV 150, 4), NULL)": as_of_df,
        "0": join_on_id(
            rentals_df, versions_df.filter("version = 0"), "user_id", profile
        ),
    }
    for expected, joined_df in joins.items():
        versions_match = expr(
            f"every(version <=> if(user_id IS NULL, NULL, {expected})) AS is_right"
        )
        partition_stats = (
            joined_df.groupBy(spark_partition_id())
            .agg(count("*").alias("size"), versions_match)
            .collect()
        )
        assert all(stats.is_right for stats in partition_stats)
        assert sum(stats.size for stats in partition_stats) == 30_000
        assert max(stats.size for stats in partition_stats) < 30_000 / 7


def test_aqe_splits_skewed_join_with_thousands_of_shuffle_partitions(spark, set_conf):
    set_conf("spark.sql.shuffle.partitions", 2100)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "100k")
    rentals_df = spark.range(150_000, numPartitions=4).selectExpr(
        "if(id % 3 = 0, 0, id) AS station", "xxhash64(id) AS ride"
    )
    joined_df = rentals_df.join(
        spark.range(1000).toDF("station"), "station"
    ).selectExpr("max(ride)")
    joined_df.collect()
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def capture_writes(table, method_name: str, monkeypatch) -> list[DataFrame]:
    """Spy on a table's write method and return a list that collects the DataFrames passed to it."""
    written_dfs = []
    original_write = getattr(table, method_name)

    def write_spy(df, *args, **kwargs):
        written_dfs.append(df)
        return original_write(df, *args, **kwargs)

    monkeypatch.setattr(table, method_name, write_spy)
    return written_dfs


def test_repair_joins_wide_facts_once_for_all_foreign_keys(
    spark, warehouse, set_conf, monkeypatch, capsys
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    curate_loads(
        warehouse,
        frames_by_domain(
            spark, [rental(), station(loaded=march(5)), bike(loaded=march(6))]
        ),
    )
    written_dfs = capture_writes(warehouse.facts, "overwrite", monkeypatch)
    assert repair_late_keys(warehouse).counts.rows_updated == 1
    # One shuffle is for the join; the other repartitions the joined facts by month.
    assert count_wide_exchanges(written_dfs[0], capsys) == 2
    version_start_cols = [fk.version_start for fk in FOREIGN_KEYS]
    assert values(warehouse.facts.read(), *version_start_cols) == [
        (None, march(6), march(5), march(5))
    ]


def test_integrity_check_partitions_scale_with_key_count(
    spark, warehouse, monkeypatch, plan_of
):
    curate_loads(
        warehouse,
        frames_by_domain(spark, [station(), *[rental(f"R{i}") for i in range(50)]]),
    )
    monkeypatch.setattr(integrity, "KEYS_PER_TASK", 10)
    checks_df = integrity.star_integrity(StoredStarSchema(warehouse))
    partition_counts = dict(
        re.findall(
            r"Exchange hashpartitioning\((\w+)#.*, (\d+)\), REPARTITION_BY_NUM",
            plan_of(checks_df),
        )
    )
    assert [partition_counts[key] for key in ("rental_sk", "rental_id", "link")] == [
        "7",
        "7",
        "22",
    ]
    assert (
        values(
            checks_df.filter("table_name = 'fact_rental'"), "rows_checked", "violations"
        )
        == [(50, 0)] * 5
    )


@pytest.mark.parametrize(("size", "is_picked_out"), [(2, True), (500_000, False)])
def test_only_small_batches_prefilter_stored_rows_with_semi_join(
    spark, warehouse, monkeypatch, plan_of, size, is_picked_out
):
    curate_loads(warehouse, frames_by_domain(spark, [station(), rental()]))
    batch = make_batch(spark, [rental("R1", march(3)), rental("R2", march(3))])
    written_dfs = capture_writes(warehouse.facts, "append", monkeypatch)
    curate_batch(
        warehouse,
        Batch(RENTALS, batch.rows, FOREIGN_KEYS, replace(batch.profile, rows=size)),
    )
    assert ("LeftSemi" in plan_of(written_dfs[0])) == is_picked_out
    facts = values(
        warehouse.facts.read(), "rental_id", "_curated_at", "start_station_from"
    )
    assert facts == [("R1", march(2, 12), march(1)), ("R2", march(3), march(1))]


def test_coordinate_split_avoids_regex_and_matches_split_part(
    spark, even_star, plan_of
):
    assert "stringsplitsql" not in plan_of(validate(even_star.batches[RENTALS])).lower()
    text_df = make_df(
        spark,
        "text string",
        [(text,) for text in (None, "", ",", "1", "1,", ",2", "é, 2", "1,2,3", ",,")],
    )
    for part_number in (1, 2, 3):
        assert all(
            values(
                text_df,
                f"{split_part_sql('text', part_number)} <=> split_part(text, ',', {part_number})",
            )
        )


@pytest.mark.parametrize(("room", "exchanges"), [(1000, 1), (0, 2)])
def test_rentals_are_read_once_when_unmatched_ids_fit_in_broadcast(
    warehouse, monkeypatch, capsys, room, exchanges
):
    monkeypatch.setattr("spokehouse.plans.validate.MAX_UNKNOWN_BYTES", room)
    corrected = [
        rental("R1", march(1), bike_id="B9"),
        rental("R1", end_station_id="S9"),
    ]
    orphans = [
        rental("R2", bike_id="B9"),
        rental("R3", user_id=None),
        rental(None, start_station_id="U1"),
    ]
    append_raw(warehouse, station(), bike(), user(), user(None), *corrected, *orphans)
    table = warehouse.validated[RENTALS]
    written_dfs = capture_writes(table, "upsert", monkeypatch)
    validate_all(warehouse, march(3))
    assert count_wide_exchanges(written_dfs[0], capsys) == exchanges
    ref_checks = values(table.read(), "rental_id", "_ref_checks_passed")
    assert ref_checks == [(None, False), ("R1", True), ("R2", False), ("R3", False)]
    assert table.folder.glob("_staging-*") == []


def test_version_lookups_shuffle_ids_without_hash_column(even_star, plan_of):
    versions = {fk: even_star.versions(fk.dimension) for fk in FOREIGN_KEYS}
    plan = plan_of(
        join_dimension_versions(
            even_star.facts(*RENTALS.columns), versions, BatchProfile()
        )
    )
    assert re.findall(r"Exchange hashpartitioning\((\w+)#.*_lane", plan) == ["_key"]


def test_small_batch_prefilters_stored_rows_with_broadcast_joins(
    spark, warehouse, set_conf, monkeypatch, plan_of
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    curate_loads(warehouse, frames_by_domain(spark, [bike(), bike("B2"), rental()]))
    version_dfs = capture_writes(warehouse.curated[BIKES], "advance", monkeypatch)
    fact_dfs = capture_writes(warehouse.facts, "append", monkeypatch)
    incremental_rows = [
        bike(loaded=march(3), battery_level="5"),
        rental("R1", march(4)),
        rental("R2", march(4)),
    ]
    curate_loads(warehouse, frames_by_domain(spark, incremental_rows * 2))
    assert set(
        re.findall(r"(\w+Join) .*Left(?:Semi|Anti)", plan_of(version_dfs[0]))
    ) == {"BroadcastHashJoin"}
    assert set(re.findall(r"(\w+Join) .*LeftSemi", plan_of(fact_dfs[0]))) == {
        "BroadcastHashJoin"
    }
    stored_rows = values(
        warehouse.curated[BIKES].read(), "bike_id", "battery_level", "is_current"
    )
    assert stored_rows == [("B1", 5, True), ("B1", 80, False), ("B2", 80, True)]
    assert values(warehouse.facts.read(), "rental_id", "bike_from") == [
        ("R1", march(1)),
        ("R2", march(3)),
    ]


def test_backfill_does_not_rescan_archived_uploads_per_day(
    spark, warehouse, monkeypatch
):
    read_count = spark.sparkContext.accumulator(0)
    lines_by_day = {}

    def count_read(path):
        read_count.add(1)
        return path

    def fake_start_pipeline(_warehouse, archive_path, _cadence, day, _clock):
        lines_by_day[day.day] = values(
            spark.read.parquet(archive_path, recursiveFileLookup=True), "line"
        )
        return Mock()

    monkeypatch.setattr(backfill, "start_pipeline", fake_start_pipeline)
    rows = [
        (f"{day}.csv", line, march(day + line - 1), f"{day}.{line}")
        for day in range(1, 6)
        for line in (1, 2)
    ]
    lines_df = make_df(spark, schemas.LANDED_LINES, rows)
    lines_df = lines_df.withColumn(
        "file_path", udf(count_read).asNondeterministic()("file_path")
    )
    backfill.backfill_uploads(warehouse, lines_df, march(1).astimezone())
    assert lines_by_day == {
        day: [row[3] for row in rows[: 2 * day]] for day in range(1, 6)
    }
    assert read_count.value == 2 * len(rows)


def test_updates_are_shuffled_without_sort_hash_column(even_star, capsys):
    for df in (even_star.facts(*RENTALS.columns), even_star.versions(DIM_BIKE)):
        df.explain("formatted")
        (shuffled_cols,) = re.findall(
            r"\) Exchange\nInput(.*)", capsys.readouterr().out
        )
        assert "bike_id" in shuffled_cols and "_id_hash" not in shuffled_cols


def test_version_lookup_results_are_aggregated_only_after_shuffle(even_star, plan_of):
    versions = {fk: even_star.versions(fk.dimension) for fk in FOREIGN_KEYS}
    plan = plan_of(
        join_dimension_versions(
            even_star.facts(*RENTALS.columns), versions, BatchProfile()
        )
    )
    assert "partial_max" in plan and not re.search(r"Exchange .*\n.*partial_max", plan)


def test_fact_load_shuffles_validated_rentals_once(
    warehouse, set_conf, monkeypatch, capsys
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    append_raw(
        warehouse,
        station(),
        rental("R1"),
        rental("R2", end_station_id="S9", start_time="2025-01-05 08:00:00"),
    )
    validate_all(warehouse, march(3))
    written_dfs = capture_writes(warehouse.facts, "append", monkeypatch)
    curate_validated(warehouse, march(3))
    assert count_wide_exchanges(written_dfs[0], capsys) == 1
    facts = values(
        warehouse.facts.read(),
        "rental_id",
        "start_month",
        "start_station_from",
        "end_station_from",
    )
    assert facts == [("R1", 202503, march(3), march(3)), ("R2", 202501, march(3), None)]


def test_only_large_month_partitions_are_split_into_evenly_sized_files(
    spark, warehouse, set_conf, monkeypatch, capsys
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr("spokehouse.operators.facts.MAX_FACTS_PER_TASK", 2000)
    start_time_sql = "if(id < 5, concat(2010 + id, '-01-05 08:00:00'), if(id < 4000, '2025-02-05 08:00:00', start_time))"
    raw_dfs = frames_by_domain(spark, [station(), rental()])
    overrides = {
        "rental_id": expr("concat('R', id)"),
        "start_time": expr(start_time_sql),
    }
    raw_dfs[RENTALS] = (
        spark.range(20_000)
        .crossJoin(broadcast(raw_dfs[RENTALS]))
        .withColumns(overrides)
        .drop("id")
    )
    written_dfs = capture_writes(warehouse.facts, "append", monkeypatch)
    curate_loads(warehouse, raw_dfs)
    assert count_wide_exchanges(written_dfs[0], capsys) == 3
    facts_df = warehouse.facts.read()
    assert values(
        facts_df, "count(*)", "count(DISTINCT rental_sk)", "count(end_station_sk)"
    ) == [(20_000,) * 3]
    rows_per_file = values(
        facts_df.withColumn("file", input_file_name()).groupBy("file").count(), "count"
    )
    assert max(rows_per_file) < 3000 and len(rows_per_file) <= 10 + 7
