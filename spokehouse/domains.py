"""The data model: source schemas, validation rules and slowly changing dimensions."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass, replace

from spokehouse.functions.casts import BOOLEAN, DATE, INTEGER, NUMBER, TEXT, TIME, Cast


@dataclass(frozen=True)
class Field:
    """A typed column, parsed from the raw column of the same name or from one comma-separated part of another."""

    name: str
    cast: Cast = TEXT
    piece_of: str | None = None
    piece: int = 1

    @property
    def source(self) -> str:
        return self.piece_of or self.name


@dataclass(frozen=True)
class Rule:
    """A named validation rule. A row is flagged when the SQL condition is true, but not when it is null."""

    flag: str
    condition: str


@dataclass(frozen=True)
class Domain:
    """A source dataset. The first field is the natural key, and fields follow the CSV column order.

    A row is valid if no rule flags it and none of the ``required`` fields is null.
    """

    name: str
    fields: tuple[Field, ...]
    rules: tuple[Rule, ...]
    required: tuple[str, ...] = ()

    @property
    def id(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def raw_columns(self) -> list[str]:
        return list(dict.fromkeys(field.source for field in self.fields))

    @property
    def converted_columns(self) -> list[str]:
        """The raw columns that are cast to a non-string type and so lose their original text."""
        return list(
            dict.fromkeys(
                field.source for field in self.fields if field.cast is not TEXT
            )
        )

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

    def up_to(self, selected_columns: Iterable[str]) -> Domain:
        """Return a copy truncated after the last field that is selected or needed for validation.

        Deduplication breaks ties column by column, so later columns cannot change the values chosen for
        earlier ones. Catalyst cannot infer that, and would read and shuffle every column.
        """
        rule_tokens = re.findall(
            r"\w+", " ".join(rule.condition for rule in self.rules)
        )
        needed_columns = {self.id, *rule_tokens, *self.required, *selected_columns}
        last_index = max(
            index
            for index, column in enumerate(self.columns)
            if column in needed_columns
        )
        return replace(self, fields=self.fields[: last_index + 1])


@dataclass(frozen=True)
class Dimension:
    """An SCD Type 2 dimension for a domain. A change in a ``tracked`` column creates a new version.

    The change hash concatenates the tracked values with ``|``. With ``escape_separator``, a ``|`` inside a value
    is escaped first, so that text moving from one column to the next also counts as a change.
    """

    name: str
    domain: Domain
    surrogate_key: str
    tracked: tuple[str, ...]
    omitted: tuple[str, ...] = ()
    escape_separator: bool = False

    @property
    def id(self) -> str:
        return self.domain.id

    @property
    def columns(self) -> list[str]:
        return [column for column in self.domain.columns if column not in self.omitted]


@dataclass(frozen=True)
class ForeignKey:
    """A rental's reference to a dimension in a given role. ``checked`` keys get a referential integrity check."""

    role: str
    dimension: Dimension
    checked: bool = True

    @property
    def id(self) -> str:
        return f"{self.role}_id"

    @property
    def surrogate_key(self) -> str:
        return f"{self.role}_sk"

    @property
    def version_start(self) -> str:
        return f"{self.role}_from"

    @property
    def domain(self) -> Domain:
        return self.dimension.domain


def _is_blank_sql(column: str) -> str:
    return f"coalesce({column}, '') = ''"


STATIONS = Domain(
    "stations",
    fields=(
        Field("station_id"),
        Field("station_name"),
        Field("latitude", NUMBER),
        Field("longitude", NUMBER),
        Field("capacity", INTEGER),
        Field("neighborhood"),
        Field("city_zone"),
        Field("install_date", DATE),
        Field("status"),
    ),
    rules=(
        Rule("MISSING_STATION_ID", _is_blank_sql("station_id")),
        Rule("INVALID_LATITUDE", "latitude IS NULL"),
        Rule("INVALID_LONGITUDE", "longitude IS NULL"),
        Rule("INVALID_CAPACITY", "coalesce(capacity, 0) <= 0"),
        Rule("MISSING_CITY_ZONE", _is_blank_sql("city_zone")),
    ),
)

BIKES = Domain(
    "bikes",
    fields=(
        Field("bike_id"),
        Field("bike_type"),
        Field("status"),
        Field("purchase_date", DATE),
        Field("last_service_date", DATE),
        Field("odometer_km", NUMBER),
        Field("battery_level", INTEGER),
        Field("firmware_version"),
    ),
    rules=(
        Rule("MISSING_BIKE_ID", _is_blank_sql("bike_id")),
        Rule("INVALID_BIKE_TYPE", "bike_type NOT IN ('classic', 'ebike')"),
        Rule("BATTERY_OUT_OF_RANGE", "battery_level NOT BETWEEN 0 AND 100"),
        Rule("NEGATIVE_ODOMETER", "odometer_km < 0"),
    ),
    required=("bike_type", "battery_level", "odometer_km"),
)

USERS = Domain(
    "users",
    fields=(
        Field("user_id"),
        Field("customer_name"),
        Field("dob", DATE),
        Field("gender"),
        Field("email"),
        Field("phone"),
        Field("address"),
        Field("city"),
        Field("state"),
        Field("region"),
        Field("kyc_status"),
        Field("registration_date", DATE),
        Field("is_student", BOOLEAN),
        Field("corporate_id"),
    ),
    rules=(
        Rule("MISSING_USER_ID", _is_blank_sql("user_id")),
        Rule("MISSING_REGION", _is_blank_sql("region")),
        Rule("MISSING_EMAIL", _is_blank_sql("email")),
    ),
)

RENTALS = Domain(
    "rentals",
    fields=(
        Field("rental_id"),
        Field("user_id"),
        Field("bike_id"),
        Field("start_station_id"),
        Field("end_station_id"),
        Field("start_time", TIME),
        Field("end_time", TIME),
        Field("duration_sec", INTEGER),
        Field("distance_km", NUMBER),
        Field("price", NUMBER),
        Field("plan_type"),
        Field("channel"),
        Field("device_info"),
        Field("start_lat", NUMBER, piece_of="start_gps", piece=1),
        Field("start_lon", NUMBER, piece_of="start_gps", piece=2),
        Field("end_lat", NUMBER, piece_of="end_gps", piece=1),
        Field("end_lon", NUMBER, piece_of="end_gps", piece=2),
        Field("is_flagged", BOOLEAN),
    ),
    rules=(
        Rule("MISSING_RENTAL_ID", "rental_id IS NULL"),
        Rule("MISSING_USER_ID", "user_id IS NULL"),
        Rule("MISSING_BIKE_ID", "bike_id IS NULL"),
        Rule("MISSING_START_STN", "start_station_id IS NULL"),
        Rule("INVALID_START_TIME", "start_time IS NULL"),
        Rule("NEGATIVE_DURATION", "duration_sec < 0"),
        Rule("NEGATIVE_DISTANCE", "distance_km < 0"),
    ),
    required=("duration_sec", "distance_km"),
)

# In processing order: rentals reference the other three, so they come last.
DOMAINS = (STATIONS, BIKES, USERS, RENTALS)

DIM_STATION = Dimension(
    "dim_station",
    STATIONS,
    "station_sk",
    tracked=("station_name", "capacity", "city_zone", "status"),
)
DIM_BIKE = Dimension(
    "dim_bike",
    BIKES,
    "bike_sk",
    tracked=("status", "battery_level", "odometer_km", "firmware_version"),
    escape_separator=True,
)
DIM_USER = Dimension(
    "dim_user",
    USERS,
    "user_sk",
    tracked=("customer_name", "region", "kyc_status", "city"),
    omitted=("address",),
)

DIMENSIONS = {
    dimension.domain: dimension for dimension in (DIM_STATION, DIM_BIKE, DIM_USER)
}

RIDER_FK = ForeignKey("user", DIM_USER)
BIKE_FK = ForeignKey("bike", DIM_BIKE)
START_STATION_FK = ForeignKey("start_station", DIM_STATION)
END_STATION_FK = ForeignKey("end_station", DIM_STATION, checked=False)

FOREIGN_KEYS = (RIDER_FK, BIKE_FK, START_STATION_FK, END_STATION_FK)
CHECKED_FOREIGN_KEYS = tuple(fk for fk in FOREIGN_KEYS if fk.checked)


def get_foreign_keys(domain: Domain) -> tuple[ForeignKey, ...]:
    """Return the domain's foreign keys to the dimensions."""
    return FOREIGN_KEYS if domain == RENTALS else ()


def get_domain(name: str) -> Domain:
    for domain in DOMAINS:
        if domain.name == name:
            return domain
    raise ValueError(
        f"unknown domain {name!r}; expected one of {', '.join(domain.name for domain in DOMAINS)}"
    )
