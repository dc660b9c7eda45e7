"""Builders for valid raw rows with per-test column overrides. All people and places are fictional."""

import csv
import os
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spokehouse import schemas
from spokehouse.analytics.star import ReplayedStarSchema
from spokehouse.domains import DOMAINS, Domain
from spokehouse.operators.batch import Batch
from spokehouse.warehouse import Warehouse


def march(day: int, hour: int = 0) -> datetime:
    """Return a datetime in March 2025. Days below 1 roll back into February."""
    return datetime(2025, 3, 1, hour) + timedelta(days=day - 1)


def _raw_row(domain: str, loaded: datetime, kind: str, columns: dict) -> dict:
    lineage = {
        "_load_id": f"{domain}-{loaded:%m%d%H}",
        "_loaded_at": loaded,
        "_source_file": f"in/{domain}_{kind}.csv",
    }
    return lineage | columns


def station(station_id="S1", loaded=march(1), kind="inc", **changes) -> dict:
    columns = {
        "station_id": station_id,
        "station_name": "Mill Lane",
        "latitude": "12.9",
        "longitude": "77.6",
        "capacity": "20",
        "neighborhood": "Old Town",
        "city_zone": "North",
        "install_date": "2021-05-04",
        "status": "active",
    }
    return _raw_row("stations", loaded, kind, columns | changes)


def bike(bike_id="B1", loaded=march(1), kind="inc", **changes) -> dict:
    columns = {
        "bike_id": bike_id,
        "bike_type": "ebike",
        "status": "available",
        "purchase_date": "2022-01-16",
        "last_service_date": "2024-09-24",
        "odometer_km": "1200.5",
        "battery_level": "80",
        "firmware_version": "v3",
    }
    return _raw_row("bikes", loaded, kind, columns | changes)


def user(user_id="U1", loaded=march(1), kind="inc", **changes) -> dict:
    columns = {
        "user_id": user_id,
        "customer_name": "Robin Example",
        "dob": "1990-02-03",
        "gender": "x",
        "email": "robin@example.org",
        "phone": "5550101234",
        "address": "1 Mill Lane",
        "city": "Milltown",
        "state": "Hills",
        "region": "North",
        "kyc_status": "verified",
        "registration_date": "2023-07-01",
        "is_student": "no",
        "corporate_id": None,
    }
    return _raw_row("users", loaded, kind, columns | changes)


def rental(rental_id="R1", loaded=march(2, 12), kind="inc", **changes) -> dict:
    columns = {
        "rental_id": rental_id,
        "user_id": "U1",
        "bike_id": "B1",
        "start_station_id": "S1",
        "end_station_id": "S1",
        "start_time": "2025-03-02 08:00:00",
        "end_time": "2025-03-02 08:10:00",
        "duration_sec": "600",
        "distance_km": "2.5",
        "price": "4.20",
        "plan_type": "payg",
        "channel": "app",
        "device_info": "phone",
        "start_gps": "12.90,77.60",
        "end_gps": "12.91,77.61",
        "is_flagged": "false",
    }
    return _raw_row("rentals", loaded, kind, columns | changes)


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    """Create a DataFrame from dicts or tuples, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def frames_by_domain(
    spark: SparkSession, rows: Iterable[dict]
) -> dict[Domain, DataFrame]:
    """Group raw rows into one DataFrame per domain, omitting domains with no rows."""
    rows = list(rows)
    rows_by_domain = {
        domain: [row for row in rows if set(domain.raw_columns) <= set(row)]
        for domain in DOMAINS
    }
    return {
        domain: make_df(spark, schemas.raw(domain), domain_rows)
        for domain, domain_rows in rows_by_domain.items()
        if domain_rows
    }


def make_batch(spark: SparkSession, rows: Iterable[dict]) -> Batch:
    ((domain, raw_df),) = frames_by_domain(spark, rows).items()
    return Batch.with_links(domain, raw_df)


def make_star(spark: SparkSession, rows: Iterable[dict]) -> ReplayedStarSchema:
    return ReplayedStarSchema(
        spark,
        [
            Batch(domain, raw_df)
            for domain, raw_df in frames_by_domain(spark, rows).items()
        ],
    )


def append_raw(warehouse: Warehouse, *rows: dict) -> None:
    """Append rows to their raw tables."""
    for domain, raw_df in frames_by_domain(warehouse.spark, rows).items():
        warehouse.raw[domain].append(raw_df.coalesce(1))


def upload_increments(landing_dir: Path, *rows: dict) -> None:
    """Write each row as its domain's incremental CSV file, with the modification time set to the row's load time."""
    landing_dir.mkdir(exist_ok=True)
    for row in rows:
        (domain,) = (
            domain for domain in DOMAINS if set(domain.raw_columns) <= set(row)
        )
        path = landing_dir / f"{domain.name}_inc.csv"
        with open(path, "w", newline="") as file:
            csv.writer(file).writerows(
                [domain.raw_columns, [row[column] for column in domain.raw_columns]]
            )
        os.utime(path, (row["_loaded_at"].timestamp(),) * 2)


def values(df: DataFrame, *columns: str) -> list:
    """Collect one column as values, or several as tuples, sorted ascending with nulls first."""
    rows = [tuple(row) for row in df.selectExpr(*columns).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return rows if len(columns) > 1 else [row[0] for row in rows]


def row_multiset(df: DataFrame) -> Counter:
    """Collect rows into a multiset for order-independent comparison."""
    return Counter(map(repr, df.collect()))


def outage(*_args, **_kwargs):
    """Raise ``OSError``. Patch a method with this stub to simulate a failure."""
    raise OSError("made-up outage")
