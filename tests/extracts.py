"""Test extracts for comparing queries with their reference SQL. All data, including malformed text, is synthetic."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from spokehouse import schemas
from spokehouse.domains import BIKES, DOMAINS, RENTALS, STATIONS, USERS, Domain
from tests.builders import bike, march, rental, station, user

SCHEMAS = {
    **{f"raw_{domain.name}": schemas.raw(domain) for domain in DOMAINS},
    "landing_lines": schemas.LANDED_LINES,
    "load_ledger": schemas.LOAD_LEDGER,
    "audit_log": schemas.AUDIT_LOG,
    "holidays": schemas.HOLIDAYS,
    "dock_readings": schemas.DOCK_READINGS,
    **{f"legacy_{name}": schema for name, schema in schemas.LEGACY.items()},
}

# All domains share these load times, so that dimension versions and rentals often have the same timestamp.
LOAD_TIMES = [
    march(-20),
    march(0, 23),
    march(1),
    march(15, 6),
    march(15, 18),
    march(30),
    march(31),
    march(31, 12),
]

_BUILDERS = {STATIONS: station, BIKES: bike, USERS: user, RENTALS: rental}

_VARIANTS = {
    "station_name": ["Quay", 'The "Old" Mill, East', "a|b", "Zürich", "駅"],
    "latitude": ["-.5", " 1e1 ", "north", "NaN"],
    "capacity": ["2", "2.5", "3.0", "0", "-1", "0.4", "1,000", "1e1"],
    "city_zone": ["South", "south", " "],
    "status": ["maintenance", "Maintenance", "retired"],
    "install_date": ["03/09/2025", "09-mAr-2025", "2025-02-30", "2025"],
    "bike_type": ["classic", "classic", "EBIKE"],
    "odometer_km": ["50000", "5e4", "49999.99", "0", "-0.0", "-1", "1e999"],
    "battery_level": ["24", "24.5", "25", "100.4", "100.5", "-0.4", "full"],
    "firmware_version": ["v4", "v|4"],
    "customer_name": ["René", "René", "Null"],
    "email": [
        "a@example.org",
        "no-at-sign",
        "a@b@example.org",
        "🚲🚲🚲@example.org",
        "@",
    ],
    "phone": ["123", "+1 555 010 9999"],
    "region": ["SOUTH", "east", " North", "West"],
    "kyc_status": ["pending"],
    "is_student": ["ON", " t ", "maybe"],
    "end_time": ["2025-03-31 23:59:59.999999", "2025-03-31 24:00:00"],
    "duration_sec": ["0", "-0.4", "-1", "90.5", "1h"],
    "distance_km": ["0", "-0", "-0.1", "30", "2 km"],
    "price": ["1.005", "2.675", "-3.335", "4.2", "1.25e2", "free"],
    "plan_type": ["unknown", "annual"],
    "channel": ["unknown", "kiosk", "corporate", "App"],
    "start_gps": ["12.5", ",77", " 1 , 2 ,3", "x,y"],
    "is_flagged": ["true", "Y", "1", "?"],
}


def write_extract(output_dir: Path, tables: dict[str, list[dict]]) -> Path:
    """Write every extract table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(schema, timestamp_utc=False)
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return output_dir


def edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate skewed tables with few IDs and many conflicting rows. One hot key per domain has a third of the rows."""
    rng = random.Random(seed)
    tables = {}
    for domain in DOMAINS:
        rows = [
            _random_row(rng, domain, rng.choice(LOAD_TIMES))
            for _ in range(3000 if domain == RENTALS else 150)
        ]
        tables[f"raw_{domain.name}"] = rows + rng.sample(rows, 20)
    tables["landing_lines"] = _random_files(rng)
    tables["load_ledger"] = [
        {
            "load_id": f"{domain.name}-{loaded_at:%m%d%H}",
            "domain": domain.name,
            "attempted_at": attempted_at,
            "status": status,
        }
        for domain in DOMAINS
        for loaded_at in [*LOAD_TIMES, march(40)]
        for status in rng.choices(["SUCCESS", "FAILED", "FAILED"], k=rng.randrange(4))
        for attempted_at in [loaded_at + timedelta(hours=rng.randrange(2))]
    ]
    tables["audit_log"] = [
        {
            "log_id": log_id,
            "batch_id": "20250301000000",
            "layer": rng.choice(["RAW", "CURATED"]),
            "domain": rng.choice(["bikes", "Bikes", None]),
            "rows_processed": rng.choice([None, 7]),
            "error_message": rng.choice([None, "first line\nsecond line"]),
            "started_at": rng.choice(LOAD_TIMES),
            "duration_sec": rng.choice([None, 1.0, 4.0]),
            "status": rng.choice(["SUCCESS", "FAILED"]),
        }
        for log_id in range(40)
    ]
    holiday_dates = [
        date(2025, 3, 15),
        date(2025, 3, 31),
        date(2025, 3, 31),
        date(2019, 1, 1),
        None,
    ]
    tables["holidays"] = [
        {"holiday_date": day, "holiday_name": rng.choice(["Fair", None])}
        for day in holiday_dates
    ]
    return tables | {"dock_readings": _random_readings(rng)} | _random_legacy_star(rng)


def _random_id(rng: random.Random, prefix: str, num_ids: int) -> str | None:
    number = 0 if rng.random() < 1 / 3 else rng.randrange(num_ids)
    return rng.choices(
        [f"{prefix}{number}", f"{prefix.lower()}1", f" {prefix}1", "", None],
        [40, 1, 1, 1, 1],
    )[0]


def _random_row(rng: random.Random, domain: Domain, loaded_at: datetime) -> dict:
    changes = {
        column: rng.choice([*_VARIANTS[column], "", None])
        for column in domain.raw_columns
        if column in _VARIANTS and rng.random() < 0.3
    }
    if domain == RENTALS:
        start = loaded_at - timedelta(
            hours=rng.choice([0, 0, 1, 30, 24 * 30, 24 * 31, -24])
        )
        start_variants = [
            str(start),
            f"{start.isoformat()}Z",
            "1970-01-01 00:00:00",
            "2036-02-07 06:28:16",
            "soon",
            None,
        ]
        changes["start_time"] = rng.choices(start_variants, [20, 5, 1, 1, 1, 1])[0]
        for column, prefix in {
            "user_id": "U",
            "bike_id": "B",
            "start_station_id": "S",
            "end_station_id": "S",
        }.items():
            changes[column] = _random_id(rng, prefix, 45)
    entity_id = _random_id(
        rng, domain.name[0].upper(), 700 if domain == RENTALS else 40
    )
    return _BUILDERS[domain](
        entity_id, loaded_at, rng.choice(["master", "inc"]), **changes
    )


def _random_line(rng: random.Random, domain: Domain, arrived_at: datetime) -> str:
    row = _random_row(rng, domain, arrived_at)
    fields = []
    for value in (row[column] for column in domain.raw_columns):
        if value is None:
            fields.append(rng.choice(["", '""', "NULL", '"null"', " null "]))
        elif "," in value or rng.random() < 0.2:
            fields.append(' "' + value.replace('"', '""') + '" ')
        else:
            fields.append(value)
    line = ",".join(fields)
    return rng.choices(
        [line, "", "  ", f'{line},"open', f'"a"b,{line}', f"{line},", fields[0]],
        [30, *[1] * 6],
    )[0]


def _random_files(rng: random.Random) -> list[dict]:
    rows = []
    for domain in DOMAINS:
        for day, name_template, num_lines in [
            (32, "{}_master.csv", 60),
            (32, "{}_inc.csv", 30),
            (35, "resent_{}_inc.csv", 20),
            (36, "{}_inc.csv", 1),
            (37, "{}_inc.CSV", 3),
            (37, "{}_incXcsv", 3),
            (38, "{}_inc.csv", 40),
        ]:
            path, arrived_at = f"day {day}/{name_template.format(domain.name)}", march(
                day, 9
            )
            lines = [_random_line(rng, domain, arrived_at) for _ in range(num_lines)]
            file_rows = [
                {
                    "file_path": path,
                    "line_no": line_no,
                    "arrived_at": arrived_at,
                    "line": line,
                }
                for line_no, line in enumerate(lines, start=1)
            ]
            rows += file_rows * rng.choice([1, 2])
    rng.shuffle(rows)
    return rows


def _random_readings(rng: random.Random) -> list[dict]:
    timestamps = [None, *(march(18) + timedelta(hours=5 * step) for step in range(40))]
    counts = [0, 0, 0, 1, 9, -1, None]
    station_ids = ["S1", "S1", "s1", "", None]
    rows = [
        (rng.choice(station_ids), rng.choice(timestamps), *rng.choices(counts, k=2))
        for _ in range(400)
    ]
    return [dict(zip(schemas.DOCK_READINGS.names, row, strict=True)) for row in rows]


def _random_legacy_star(rng: random.Random) -> dict[str, list[dict]]:
    def random_value(column: str, data_type: str):
        values_by_type = {
            "bigint": range(-5, 150),
            "string": [
                "",
                "A",
                "a",
                *map(str, range(40 if column == "rental_id" else 5)),
            ],
            "timestamp": LOAD_TIMES[:4],
            "boolean": [True, False],
            "int": [20230301, 20230230, 19700101, 20301231, 0],
            "double": [1.5, 2.0],
        }
        return rng.choice([*values_by_type[data_type], None])

    tables = {}
    for name, schema in schemas.LEGACY.items():
        rows = [
            {
                field.name: random_value(field.name, field.dataType.simpleString())
                for field in schema
            }
            for _ in range(70)
        ]
        rows = [row | {schema.names[0]: rng.randrange(150)} for row in rows]
        tables[f"legacy_{name}"] = rows + rows[:10]
    return tables
