"""Deduplication of raw records by id.

The latest row has the greatest ``_loaded_at``. Ties prefer incremental loads over full exports, then the greater raw
string values, compared column by column with nulls lowest. The ordering is total, so results never depend on row order.

Rows are shuffled by id and sorted once. Downstream windows built with ``id_window_sql`` reuse that shuffle and sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.times import timestamp_literal_sql
from spokehouse.operators.batch import Batch

# Sorting by the id hash first avoids comparing the long prefix that ids share.
ID_HASH = "_id_hash"

# Target rows per sort task. Large batches use more than the session's shuffle partitions to meet it.
ROWS_PER_TASK = 1_000_000

_IS_INCREMENT = "endswith(_source_file, '_inc.csv')"


def with_id_hash(df: DataFrame, id_column: str) -> DataFrame:
    return (
        df
        if ID_HASH in df.columns
        else df.selectExpr("*", f"xxhash64({id_column}) AS {ID_HASH}")
    )


def id_window_sql(id_column: str, *order_by: str) -> str:
    """Return a SQL window specification partitioned by id. The input must have the ``ID_HASH`` column."""
    return f"PARTITION BY {ID_HASH}, {id_column} ORDER BY {', '.join(order_by)}"


def recency_order_sql(data_columns: Sequence[str]) -> list[str]:
    """Return SQL expressions that sort an id's rows from oldest to latest, given the raw data columns after the id."""
    return ["_loaded_at", _IS_INCREMENT, *data_columns, "_source_file", "_load_id"]


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key in the given SQL sort order. Null is treated as a regular key.

    Spark applies the limit both before and after the shuffle, so even a heavily skewed key shuffles only one row per
    input task.
    """
    key_list = ", ".join(keys)
    row_number_sql = f"row_number() OVER (PARTITION BY xxhash64({key_list}), {key_list} ORDER BY {', '.join(order_by)})"
    return (
        df.selectExpr("*", f"{row_number_sql} AS _place")
        .filter("_place = 1")
        .drop("_place")
    )


def get_latest_per_id(batch: Batch) -> DataFrame:
    """Return the latest raw row per id, partitioned and sorted by ``ID_HASH``."""
    # This filter removes no rows. It prunes older files when the batch is the unprocessed part of a table.
    df = batch.rows.filter(
        f"_loaded_at >= {timestamp_literal_sql(batch.profile.first_load)}"
    )
    ordered_df = _with_next_load(
        df, batch, recency_order_sql(batch.domain.raw_columns[1:]), shuffle_key=ID_HASH
    )
    return ordered_df.filter("_next_load IS NULL")


def get_latest_per_load(batch: Batch, columns: Sequence[str]) -> DataFrame:
    """Return the latest raw row per id and load with the given leading data columns, partitioned by id.

    ``_next_load`` is the timestamp of the id's next load, or null for its last load.
    """
    df = batch.rows.selectExpr("_loaded_at", f"{_IS_INCREMENT} AS _increment", *columns)
    ordered_df = _with_next_load(
        df,
        batch,
        ["_loaded_at", "_increment", *columns[1:]],
        shuffle_key=batch.domain.id,
    )
    return ordered_df.filter("_next_load IS DISTINCT FROM _loaded_at")


def get_latest_per_load_with_lineage(batch: Batch) -> DataFrame:
    """Return the same rows as ``get_latest_per_load``, with all raw columns including lineage."""
    ordered_df = _with_next_load(
        batch.rows,
        batch,
        recency_order_sql(batch.domain.raw_columns[1:]),
        shuffle_key=batch.domain.id,
    )
    return ordered_df.filter("_next_load IS DISTINCT FROM _loaded_at")


def get_latest_with_delivery_count(batch: Batch) -> DataFrame:
    """Return the latest raw row per id, with the id's row count as ``deliveries``.

    Map-side aggregation of whole rows costs a second sort, so it is used only for hot keys.
    """
    id_column, *data_columns = batch.domain.raw_columns
    order_by = recency_order_sql(data_columns)
    columns = ["_load_id", "_loaded_at", "_source_file", *data_columns]
    is_hot = _is_hot_key_sql(batch)
    window = f"OVER ({id_window_sql(id_column, *order_by)})"
    non_hot_df = (
        _repartition_with_id_hash(
            batch.rows.filter(f"NOT {is_hot or 'false'}"), batch, ID_HASH
        )
        .selectExpr(
            "*",
            f"lead(true) {window} AS _has_next",
            f"bigint(row_number() {window}) AS deliveries",
        )
        .filter("_has_next IS NULL")
        .select(id_column, *columns, "deliveries")
    )
    if not is_hot:
        return non_hot_df
    latest_row = F.expr(f"max(struct({', '.join(order_by)})) AS newest")
    hot_df = (
        batch.rows.filter(is_hot)
        .groupBy(id_column)
        .agg(latest_row, F.expr("count(*) AS deliveries"))
    )
    return non_hot_df.unionByName(
        hot_df.selectExpr(
            id_column, *[f"newest.{column}" for column in columns], "deliveries"
        )
    )


def _with_next_load(
    df: DataFrame, batch: Batch, order_by: Sequence[str], shuffle_key: str
) -> DataFrame:
    """Sort each id's rows from oldest to latest and add the next row's load time as ``_next_load``.

    Hot keys are first deduplicated to one row per load on the map side to limit task skew.
    """
    id_column = batch.domain.id
    if is_hot := _is_hot_key_sql(batch):
        deduped_hot_df = keep_first(
            df.filter(is_hot),
            [id_column, "_loaded_at"],
            [f"{expr} DESC" for expr in order_by],
        )
        df = df.filter(f"NOT {is_hot}").unionByName(deduped_hot_df)
    next_load_sql = (
        f"lead(_loaded_at) OVER ({id_window_sql(id_column, *order_by)}) AS _next_load"
    )
    return _repartition_with_id_hash(df, batch, shuffle_key).selectExpr(
        "*", next_load_sql
    )


def _is_hot_key_sql(batch: Batch) -> str | None:
    """Return a SQL predicate for hot keys, or ``None`` if there are none. If the list was truncated, all keys match."""
    return (
        "true"
        if batch.profile.has_unlisted_hot_ids
        else batch.profile.is_hot_sql(batch.domain.id)
    )


def _repartition_with_id_hash(
    df: DataFrame, batch: Batch, shuffle_key: str
) -> DataFrame:
    """Repartition by ``shuffle_key`` and add ``ID_HASH``.

    The hash does not compress, so it is computed after the shuffle unless it is the shuffle key.
    """
    id_column = batch.domain.id
    num_partitions = batch.profile.rows // ROWS_PER_TASK
    df = with_id_hash(df, id_column) if shuffle_key == ID_HASH else df
    is_large = num_partitions > int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return with_id_hash(
        (
            df.repartition(num_partitions, shuffle_key)
            if is_large
            else df.repartition(shuffle_key)
        ),
        id_column,
    )
