"""Data quality reports: source profiling, validation results and reconciliation between layers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_if, explode, lit, to_date

from spokehouse.analytics.star import StarSchema
from spokehouse.domains import (
    CHECKED_FOREIGN_KEYS,
    DIMENSIONS,
    RENTALS,
    Dimension,
    Domain,
)
from spokehouse.functions.casts import BOOLEAN, DATE, INTEGER, NUMBER, TEXT, TIME
from spokehouse.functions.numeric import money_difference, sum_money, percentage
from spokehouse.operators.batch import Batch
from spokehouse.operators.dedup import id_window_sql, with_id_hash
from spokehouse.operators.frames import union_all
from spokehouse.operators.scd2 import change_hash_sql, tracked_text_sql
from spokehouse.operators.validation import validate_per_load, cast_fields

# Encode every typed value as a (double, bigint) pair so that columns of all types share one shuffle.
_NUMERIC_PAIR_TEMPLATES = {
    NUMBER: "{}, 0L",
    INTEGER: "0D, {}",
    BOOLEAN: "0D, bigint({})",
    DATE: "0D, bigint(unix_date({}))",
    TIME: "0D, unix_micros({})",
}


def _with_domain(df: DataFrame, domain: Domain) -> DataFrame:
    return df.selectExpr(f"'{domain.name}' AS domain", "*")


def _sum_counts_by_column(counts: DataFrame, columns: list[str]) -> DataFrame:
    """Sum the counts per ``column_name``, zero-filling any of ``columns`` that has no rows."""
    names_df = counts.sparkSession.range(1, numPartitions=1).select(
        explode(lit(columns)).alias("column_name")
    )
    sum_exprs = [
        F.expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in counts.columns
        if name != "column_name"
    ]
    return union_all([counts, names_df]).groupBy("column_name").agg(*sum_exprs)


def upload_summary(raw_df: DataFrame, domain: Domain) -> DataFrame:
    """Count loaded rows and new ids per file and upload time. An id is new if no earlier upload of the file had it."""
    counts_by_id = raw_df.groupBy("_source_file", "_loaded_at", domain.id).count()
    first_seen_sql = f"min(_loaded_at) OVER (PARTITION BY _source_file, {domain.id})"
    return (
        counts_by_id.withColumn(
            "is_new",
            F.expr(f"{domain.id} IS NOT NULL AND _loaded_at = {first_seen_sql}"),
        )
        .groupBy("_source_file", "_loaded_at", lit(domain.name).alias("domain"))
        .agg(F.sum("count").alias("rows_loaded"), count_if("is_new").alias("new_ids"))
    )


def cast_profile(batch: Batch) -> DataFrame:
    """Count missing values, failed casts, successful casts and distinct values per typed column."""
    domain = batch.domain
    fields = [field for field in domain.fields if field.cast is not TEXT]
    null_checks = [
        f"{column} IS NULL AS _no_{column}" for column in domain.converted_columns
    ]
    stack_args = ", ".join(
        f"'{f.name}', _no_{f.source}, {_NUMERIC_PAIR_TEMPLATES[f.cast].format(f.name)}"
        for f in fields
    )
    counts = (
        cast_fields(batch.rows, domain, keep=null_checks)
        .selectExpr(
            f"stack({len(fields)}, {stack_args}) AS (column_name, is_missing, real, whole)"
        )
        .groupBy("column_name", "is_missing", "real", "whole")
        .count()
        .withColumn("is_readable", F.expr("real IS NOT NULL AND whole IS NOT NULL"))
        .selectExpr(
            "column_name",
            "if(is_missing, count, 0) AS missing",
            "if(is_missing OR is_readable, 0, count) AS unreadable",
            "if(is_readable, count, 0) AS readable",
            "int(is_readable) AS distinct_values",
        )
    )
    return _with_domain(
        _sum_counts_by_column(counts, [field.name for field in fields]), domain
    )


def flag_counts(batch: Batch) -> DataFrame:
    """Count the ids whose latest row violates each rule. Failures without a flag are reported as NO_FLAG."""
    latest_rows = validate_per_load(batch, wanted=[]).filter("_is_newest")
    # One row per flag combination. A domain has few rules, so this is at most a few hundred rows.
    combinations = latest_rows.groupBy(
        "_dq_passed", F.expr("array_join(_dq_flags, ',') AS flags")
    ).count()
    counts = (
        combinations.selectExpr("*", "sum(count) OVER () AS all_rows")
        .filter("NOT _dq_passed")
        .selectExpr(
            "explode(split(if(flags = '', 'NO_FLAG', flags), ',')) AS flag",
            "count",
            "all_rows",
        )
        .groupBy("flag")
        .agg(
            F.sum("count").alias("failed_rows"),
            percentage("sum(count)", "max(all_rows)").alias("pct_of_rows"),
        )
    )
    return _with_domain(counts, batch.domain)


def pass_rate_by_day(batch: Batch) -> DataFrame:
    """Return the raw row count, validated row count (one per id and load) and validation pass rate per load date."""
    load_date_sql = "to_date(_loaded_at) AS load_date"
    validated = validate_per_load(batch, wanted=[]).selectExpr(
        load_date_sql, "_dq_passed"
    )
    daily_counts = (
        union_all([batch.rows.selectExpr(load_date_sql), validated])
        .groupBy("load_date")
        .agg(
            F.expr("count_if(_dq_passed IS NULL) AS raw_rows"),
            F.expr("count(_dq_passed) AS judged_rows"),
            F.expr("count_if(_dq_passed) AS passed_rows"),
        )
    )
    return _with_domain(
        daily_counts.withColumn("pass_rate", percentage("passed_rows", "judged_rows")),
        batch.domain,
    )


def orphan_references(
    rentals: Batch, raw_by_domain: Mapping[Domain, DataFrame]
) -> DataFrame:
    """Return rider, bike and start station ids referenced by a rental's latest row but missing from the raw data."""
    referenced_ids = (
        validate_per_load(rentals, wanted=[])
        .filter("_is_newest")
        .unpivot(
            "start_time",
            [fk.id for fk in CHECKED_FOREIGN_KEYS],
            "reference",
            "missing_id",
        )
        .filter("missing_id IS NOT NULL")
        .groupBy("reference", "missing_id")
        .agg(F.expr("count(*) AS rentals"), F.expr("max(start_time) AS last_start"))
    )
    known_ids = union_all(
        raw_by_domain[fk.domain].selectExpr(
            f"'{fk.id}' AS reference", f"{fk.dimension.id} AS missing_id"
        )
        for fk in CHECKED_FOREIGN_KEYS
    )
    return referenced_ids.join(
        known_ids.distinct(), ["reference", "missing_id"], "left_anti"
    )


def _prior_loads_window_sql(domain: Domain) -> str:
    return f"OVER ({id_window_sql(domain.id, '_loaded_at')} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"


def layer_reconciliation(batch: Batch) -> DataFrame:
    """Return one row reconciling a domain's row counts across the raw, validated and curated layers.

    A valid row is curated if it is the id's first or differs from its previous valid row. Rentals are insert-only,
    so only their first valid row counts.
    """
    domain = batch.domain
    content_sql = (
        change_hash_sql(DIMENSIONS[domain]) if domain in DIMENSIONS else "true"
    )
    counts = (
        validate_per_load(
            batch, wanted=DIMENSIONS[domain].tracked if domain in DIMENSIONS else []
        )
        .selectExpr("*", f"if(_dq_passed, {content_sql}, NULL) AS offer")
        .selectExpr(
            "*", f"last(offer, true) {_prior_loads_window_sql(domain)} AS last_offer"
        )
        .selectExpr(
            f"{batch.profile.rows}L AS raw_rows",
            "count_if(_is_newest) AS validated_rows",
            "count_if(_is_newest AND _dq_passed) AS passing_rows",
            "count_if(_dq_passed AND offer IS DISTINCT FROM last_offer) AS curated_rows",
            "count_if(_dq_passed AND last_offer IS NULL) AS curated_ids",
            "count_if(_is_newest AND NOT _dq_passed AND last_offer IS NOT NULL) AS curated_now_failing",
        )
    )
    return _with_domain(counts, domain)


def load_outcomes(batch: Batch, curated: DataFrame) -> DataFrame:
    """Count each load's valid rows and the rows it inserted and closed in the domain's curated table."""
    domain = batch.domain
    start_sql, end_sql = (
        ("effective_from", "effective_to")
        if domain in DIMENSIONS
        else ("_curated_at", "timestamp(NULL)")
    )
    validation_events = validate_per_load(batch, wanted=[]).selectExpr(
        "_loaded_at AS loaded_at", "if(_dq_passed, 'valid', 'invalid') AS event"
    )
    write_events = curated.selectExpr(
        f"stack(2, {start_sql}, 'inserted', {end_sql}, 'closed') AS (loaded_at, event)"
    )
    count_exprs = [
        F.expr(f"count_if(event = '{event}') AS rows_{event}")
        for event in ("valid", "inserted", "closed")
    ]
    events = union_all(
        [validation_events, write_events.filter("loaded_at IS NOT NULL")]
    )
    return _with_domain(events.groupBy("loaded_at").agg(*count_exprs), domain)


def ignored_corrections(rentals: Batch) -> DataFrame:
    """Return rentals whose latest row is valid but differs in price or flag from the row inserted as the fact."""
    valid_values_sql = "if(_dq_passed, struct(price, is_flagged), NULL)"
    return (
        validate_per_load(rentals)
        .selectExpr(
            "*",
            f"first({valid_values_sql}, true) {_prior_loads_window_sql(RENTALS)} AS fact",
        )
        .filter("_is_newest AND _dq_passed AND fact IS NOT NULL")
        .filter(
            "fact.price IS DISTINCT FROM price OR fact.is_flagged IS DISTINCT FROM is_flagged"
        )
        .withColumn("price_change", money_difference("price", "fact.price"))
        .selectExpr(
            "rental_id",
            "fact.price AS fact_price",
            "price AS latest_price",
            "price_change",
            "fact.is_flagged AS fact_flagged",
            "is_flagged AS latest_flagged",
            "_loaded_at AS corrected_at",
        )
    )


def change_causes(versions: DataFrame, dimension: Dimension) -> DataFrame:
    """Count, per tracked column, the versions where it changed, those where only it changed, and the affected ids."""
    window_sql = f"OVER ({id_window_sql(dimension.id, 'effective_from')})"
    text_exprs = {
        column: tracked_text_sql(dimension, column) for column in dimension.tracked
    }
    changed_sql = ", ".join(
        f"if({expr} != lag({expr}) {window_sql}, '{column}', NULL)"
        for column, expr in text_exprs.items()
    )
    counts_by_id = (
        with_id_hash(versions, dimension.id)
        .selectExpr(dimension.id, f"array_compact(array({changed_sql})) AS changed")
        .selectExpr(
            dimension.id,
            "explode(changed) AS column_name",
            "size(changed) = 1 AS is_sole",
        )
        .groupBy(dimension.id, "column_name")
        .agg(
            F.expr("count(*) AS changes"),
            F.expr("count_if(is_sole) AS sole_changes"),
            F.expr("1 AS entities"),
        )
        .drop(dimension.id)
    )
    return _with_domain(
        _sum_counts_by_column(counts_by_id, list(dimension.tracked)), dimension.domain
    )


def late_rentals_per_day(star: StarSchema) -> DataFrame:
    """Summarize late-arriving rentals per ride date: those loaded after that date, which missed its snapshots."""
    return (
        star.facts("start_time", "price", "_curated_at")
        .withColumn("delay", F.expr("greatest(datediff(_curated_at, start_time), 0)"))
        .groupBy(to_date("start_time").alias("ride_date"))
        .agg(
            F.expr("count(*) AS rentals"),
            F.expr("count_if(delay > 0) AS late_rentals"),
            F.expr("max(delay) AS max_delay_days"),
            coalesce(sum_money("if(delay > 0, price, NULL)"), lit(0.0)).alias(
                "late_revenue"
            ),
        )
    )
