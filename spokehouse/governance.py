"""Role-based access control. Column masks and row filters are applied at read time; stored data is unchanged.

The role is a column, so one pass can serve several roles. For a single role it is a literal, and Catalyst's
constant folding reduces the policy to the branches that apply.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, create_map, explode, lit, upper, when

from spokehouse.analytics.star import StoredStarSchema
from spokehouse.domains import USERS, Dimension
from spokehouse.functions.masks import redact_email, mask_email, mask_phone
from spokehouse.warehouse import Warehouse

# Trusted roles see everything, analysts see all but full emails, and regional roles are restricted to one region.
# Any other role gets the strictest masks, and no rows from region-filtered tables if it has the regional prefix.
TRUSTED_ROLES = ("SYSADMIN", "PIPELINE")
ANALYST = "ANALYST"
REGIONAL_ROLES = {"OPS_NORTH": "NORTH", "OPS_SOUTH": "SOUTH", "OPS_EAST": "EAST"}
REGIONAL_PREFIX = "OPS_"

POSITION_COLUMNS = ("start_lat", "start_lon", "end_lat", "end_lon")
# The source text of a validated rental also contains its GPS coordinates.
SENSITIVE_COLUMNS = ("email", "phone", *POSITION_COLUMNS, "_source_text")


def apply_access_policies(df: DataFrame, roles: Sequence[str]) -> DataFrame:
    """Return the masked and filtered rows for each role, with the role in a leading ``role`` column.

    Masks are selected by column name. If there is a ``region`` column, a regional role gets only its own region.
    """
    result_df = df.select(
        (lit(roles[0]) if len(roles) == 1 else explode(lit(list(roles)))).alias("role"),
        "*",
    )
    role = col("role")
    if "region" in df.columns and (regional_roles := list(filter(is_regional, roles))):
        result_df = result_df.filter(
            ~role.isin(regional_roles) | (_get_role_region(role) == upper("region"))
        )
    return result_df.withColumns(
        {
            column: _mask_column(column, role)
            for column in SENSITIVE_COLUMNS
            if column in df.columns
        }
    )


def is_regional(role: str) -> bool:
    """Return whether a role is restricted to one region, even if that region is unknown or misspelled."""
    return role.strip().upper().startswith(REGIONAL_PREFIX)


def can_read(role: str, table_name: str) -> bool:
    """Return whether ``role`` may read the table.

    Raw text cannot be masked by column, so only trusted roles may read the raw layer. Regional roles may not
    read the layers upstream of the star schema, because rentals have no region until they are curated.
    """
    layer = table_name.split("/")[0]
    if layer == "raw":
        return role in TRUSTED_ROLES
    return layer != "validated" or not is_regional(role)


def read_as(warehouse: Warehouse, table_name: str, role: str) -> DataFrame:
    """A table such as ``curated/dim_user`` as ``role`` may see it.

    The region of a fact is that of the rider version it is tied to.
    """
    table = warehouse.tables[table_name]
    if not can_read(role, table_name):
        raise PermissionError(f"role {role} may not read {table_name}")
    df = table.read()
    if table is warehouse.facts and is_regional(role):
        df = df.join(
            warehouse.curated[USERS].read().select("user_sk", "region"), "user_sk"
        )
    return apply_access_policies(df, [role]).select(table.schema.names)


def register_views(warehouse: Warehouse, role: str) -> list[str]:
    """Register temp views such as ``curated_dim_user`` over the data currently visible to ``role``."""
    views = {name: name.replace("/", "_") for name in warehouse.tables}
    for name, view in views.items():
        if can_read(role, name):
            read_as(warehouse, name, role).createOrReplaceTempView(view)
        else:
            warehouse.spark.catalog.dropTempView(view)
    return [view for name, view in views.items() if can_read(role, name)]


class GovernedStarSchema(StoredStarSchema):
    """The curated tables under one role's access policies, so every report inherits its masks and row filters."""

    def __init__(self, warehouse: Warehouse, role: str):
        super().__init__(warehouse)
        self.role = role

    def versions(self, dimension: Dimension) -> DataFrame:
        return read_as(self.warehouse, f"curated/{dimension.name}", self.role)

    def facts(self, *columns: str) -> DataFrame:
        return read_as(self.warehouse, "curated/fact_rental", self.role)


def _mask_column(column: str, role: Column) -> Column:
    value = col(column)
    is_privileged = role.isin(*TRUSTED_ROLES, ANALYST)
    if column == "email":
        masked = when(is_privileged, mask_email(value)).otherwise(redact_email(value))
        return when(role.isin(*TRUSTED_ROLES), value).otherwise(masked)
    return when(is_privileged, value).otherwise(
        mask_phone(value) if column == "phone" else None
    )


def _get_role_region(role: Column) -> Column:
    return create_map(*[lit(text) for pair in REGIONAL_ROLES.items() for text in pair])[
        role
    ]
