"""Explicit schemas for all tables. Schemas are never inferred from the data."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from spokehouse.domains import DIMENSIONS, FOREIGN_KEYS, RENTALS, Dimension, Domain

STRING = StringType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT, BIGINT = IntegerType(), LongType()
DATE, TIMESTAMP = DateType(), TimestampType()
STRING_ARRAY = ArrayType(STRING)


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _column_types(domain: Domain, columns: list[str]) -> dict[str, DataType]:
    return {column: domain.field(column).cast.data_type for column in columns}


def curated_table_name(domain: Domain) -> str:
    """Return the name of the domain's table in the star schema."""
    return DIMENSIONS[domain].name if domain in DIMENSIONS else "fact_rental"


def raw(domain: Domain) -> StructType:
    string_columns = dict.fromkeys(domain.raw_columns, STRING)
    return _schema(
        _load_id=STRING, _loaded_at=TIMESTAMP, _source_file=STRING, **string_columns
    )


def validated(domain: Domain) -> StructType:
    """Return the schema of the domain's validated table.

    ``_source_text`` holds the original string of each cast value, for diagnosing failures and breaking ties later.
    """
    return _schema(
        **_column_types(domain, domain.columns),
        _dq_passed=BOOLEAN,
        _dq_flags=STRING_ARRAY,
        _source_file=STRING,
        **({"_ref_checks_passed": BOOLEAN} if domain == RENTALS else {}),
        _loaded_at=TIMESTAMP,
        _load_id=STRING,
        _source_text=_schema(**dict.fromkeys(domain.converted_columns, STRING)),
        _validated_at=TIMESTAMP,
    )


def versions(dimension: Dimension) -> StructType:
    return _schema(
        **{dimension.surrogate_key: BIGINT},
        **_column_types(dimension.domain, dimension.columns),
        effective_from=TIMESTAMP,
        effective_to=TIMESTAMP,
        is_current=BOOLEAN,
        _hash_diff=STRING,
    )


def _snapshot_schema(**columns: DataType) -> StructType:
    return _schema(snapshot_date=DATE, **columns, _computed_at=TIMESTAMP)


LANDED_LINES = _schema(
    file_path=STRING, line_no=BIGINT, arrived_at=TIMESTAMP, line=STRING
)

ARCHIVED_LINES = StructType([*LANDED_LINES, StructField("version", STRING)])

REJECTS = _schema(
    file_path=STRING,
    line_no=BIGINT,
    domain=STRING,
    reason=STRING,
    field_count=INT,
    loaded=BOOLEAN,
    line=STRING,
    upload_id=STRING,
)

LOADED_FILES = _schema(
    upload_id=STRING,
    file_path=STRING,
    domain=STRING,
    loaded_at=TIMESTAMP,
    rows_loaded=BIGINT,
)

LOAD_LEDGER = _schema(
    load_id=STRING, domain=STRING, attempted_at=TIMESTAMP, status=STRING
)

HOLIDAYS = _schema(holiday_date=DATE, holiday_name=STRING)

DOCK_READINGS = _schema(
    station_id=STRING, reported_at=TIMESTAMP, bikes_available=INT, docks_free=INT
)

OUTAGES = _schema(
    station_id=STRING,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    state=STRING,
    readings=BIGINT,
    is_open=BOOLEAN,
)

_VALIDITY_COLUMNS = {
    "effective_from": TIMESTAMP,
    "effective_to": TIMESTAMP,
    "is_current": BOOLEAN,
}

# Star schema of the legacy deployment.
LEGACY = {
    "dim_station": _schema(
        station_sk=BIGINT,
        station_id=STRING,
        city_zone=STRING,
        capacity=BIGINT,
        **_VALIDITY_COLUMNS,
    ),
    "dim_bike": _schema(
        bike_sk=BIGINT,
        bike_id=STRING,
        status=STRING,
        battery_level=BIGINT,
        **_VALIDITY_COLUMNS,
    ),
    "dim_user": _schema(
        user_sk=BIGINT,
        user_id=STRING,
        region=STRING,
        kyc_status=STRING,
        **_VALIDITY_COLUMNS,
    ),
    "fact_rental": _schema(
        rental_sk=BIGINT,
        rental_id=STRING,
        **{foreign_key.surrogate_key: BIGINT for foreign_key in FOREIGN_KEYS},
        date_sk=INT,
        start_time=TIMESTAMP,
        price=DOUBLE,
    ),
}

DIM_DATE = _schema(
    date_sk=INT,
    full_date=DATE,
    year=INT,
    quarter=INT,
    month=INT,
    month_name=STRING,
    week_of_year=INT,
    day_of_week=INT,
    day_name=STRING,
    is_weekend=BOOLEAN,
    is_holiday=BOOLEAN,
)

FACT_RENTAL = _schema(
    rental_sk=BIGINT,
    **_column_types(RENTALS, RENTALS.columns),
    **{foreign_key.surrogate_key: BIGINT for foreign_key in FOREIGN_KEYS},
    **{foreign_key.version_start: TIMESTAMP for foreign_key in FOREIGN_KEYS},
    date_sk=INT,
    anomaly_score=DOUBLE,
    anomaly_rules_hit=STRING_ARRAY,
    _curated_at=TIMESTAMP,
    start_month=INT,
)

RENTAL_TOTALS = _schema(
    channel=STRING,
    plan_type=STRING,
    is_flagged=BOOLEAN,
    anomaly_rules_hit=STRING_ARRAY,
    rentals=BIGINT,
    _exact_sum=DecimalType(38, 12),
    _oversize_sum=DOUBLE,
)

AUDIT_LOG = _schema(
    log_id=BIGINT,
    batch_id=STRING,
    layer=STRING,
    domain=STRING,
    table_name=STRING,
    operation=STRING,
    rows_processed=BIGINT,
    rows_inserted=BIGINT,
    rows_updated=BIGINT,
    rows_skipped=BIGINT,
    dq_failures=BIGINT,
    error_code=STRING,
    error_message=STRING,
    source_file=STRING,
    started_at=TIMESTAMP,
    finished_at=TIMESTAMP,
    duration_sec=DOUBLE,
    status=STRING,
)

SNAPSHOTS = {
    "kpi_anomalous_rental": _snapshot_schema(
        total_rentals=BIGINT,
        flagged_rentals=BIGINT,
        anomaly_probability=DOUBLE,
        top_rules_hit=STRING_ARRAY,
    ),
    "kpi_station_availability": _snapshot_schema(
        station_sk=BIGINT,
        station_id=STRING,
        city_zone=STRING,
        pct_time_available=DOUBLE,
        avg_bikes_available=DOUBLE,
        avg_docks_free=DOUBLE,
    ),
    "kpi_rider_engagement": _snapshot_schema(
        total_registered=BIGINT, active_last_30d=BIGINT, engagement_ratio=DOUBLE
    ),
    "kpi_fleet_health": _snapshot_schema(
        total_bikes=BIGINT,
        healthy_bikes=BIGINT,
        health_index=DOUBLE,
        ebikes_low_battery=BIGINT,
        bikes_overdue_service=BIGINT,
    ),
    "kpi_arr_by_channel": _snapshot_schema(
        channel=STRING,
        plan_type=STRING,
        total_rentals=BIGINT,
        total_revenue=DOUBLE,
        avg_rental_rev=DOUBLE,
    ),
}
