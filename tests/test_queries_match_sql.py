"""Parity tests: each query with a SQL equivalent must match the result of running that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

from spokehouse.queries import all_queries, equivalent_sql
from tests.extracts import SCHEMAS, edge_case_tables, write_extract

# The sort order each query guarantees, as an ORDER BY clause over its output columns.
SORT_KEYS = {
    "rentals_per_day": "ride_date",
    "revenue_per_day": "ride_date",
    "revenue_trend_by_channel": "ride_date",
    "station_version_history": "station_id, from_date, is_current",
    "user_version_history": "user_id, from_date, is_current",
    "bike_version_history": "bike_id, from_date, is_current",
    "audit_recent": "run_date DESC",
    "flagged_rentals": "ride_date DESC",
    "anomaly_trend": "snapshot_date",
    "engagement_trend": "snapshot_date",
    "fleet_trend": "snapshot_date",
    "availability_latest": "pct_time_available",
    "low_availability_stations": "pct_time_available",
    "rider_activity": "total_rentals DESC",
    "ebike_battery_levels": "battery_level",
    "revenue_latest": "total_revenue DESC NULLS FIRST",
    "rentals_by_weekday": "day_of_week",
    "rentals_by_month": "month",
    "rentals_by_quarter": "year, quarter",
}


@pytest.fixture(scope="module")
def extracts(sample_data, tmp_path_factory) -> dict[str, Path]:
    return {
        "sample": sample_data / "sf0.001",
        "awkward": write_extract(
            tmp_path_factory.mktemp("awkward"), edge_case_tables()
        ),
        "empty": write_extract(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="module")
def results(request, spark, extracts):
    """Yield futures for the selected queries, run concurrently because each mostly waits on small Spark jobs."""

    def run_query(name: str, extract: str) -> pa.Table:
        return all_queries()[name](spark, str(extracts[extract])).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["extract"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", equivalent_sql.names())
@pytest.mark.parametrize("extract", ["sample", "awkward", "empty"])
def test_query_matches_equivalent_sql(results, extracts, name, extract):
    actual = results[name, extract].result()
    conn = duckdb.connect(config={"threads": 1})
    for table in SCHEMAS:
        conn.read_parquet(str(extracts[extract] / f"{table}.parquet")).create_view(
            table
        )
    conn.execute(f"CREATE TABLE expected AS {equivalent_sql.build_statement(name)}")

    uncovered_columns = equivalent_sql.uncovered_columns(name)
    assert set(uncovered_columns) <= set(actual.column_names)
    conn.register("actual", _strip_time_zones(actual.drop_columns(uncovered_columns)))
    assert _describe_columns(conn, "actual") == _describe_columns(conn, "expected")
    assert conn.sql("FROM actual EXCEPT ALL FROM expected").fetchall() == []
    assert conn.sql("FROM expected EXCEPT ALL FROM actual").fetchall() == []

    if name in SORT_KEYS:
        conn.register(
            "numbered",
            actual.append_column("place", pa.array(range(len(actual)), pa.int64())),
        )
        ranks = conn.sql(
            f"SELECT rank() OVER (ORDER BY {SORT_KEYS[name]}) FROM numbered ORDER BY place"
        ).fetchall()
        assert ranks == sorted(ranks)


def _describe_columns(
    conn: duckdb.DuckDBPyConnection, table: str
) -> list[tuple[str, str]]:
    return [column[:2] for column in conn.sql(f"DESCRIBE {table}").fetchall()]


def _strip_time_zones(table: pa.Table) -> pa.Table:
    fields = [
        f.with_type(pa.timestamp("us")) if pa.types.is_timestamp(f.type) else f
        for f in table.schema
    ]
    return table.cast(pa.schema(fields))
