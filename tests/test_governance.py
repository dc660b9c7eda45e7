import pytest
from pyspark.errors import AnalysisException

from spokehouse.analytics import catalog
from spokehouse.domains import USERS
from spokehouse.governance import read_as, register_views
from spokehouse.plans.audit import require_success
from spokehouse.plans.curate import curate_loads
from spokehouse.warehouse import Warehouse
from tests.builders import frames_by_domain, march, rental, user, values

# Synthetic email, phone and latitude used in the test rows.
UNMASKED_VALUES = ("robin@example.org", "5550101234", 12.9)
MASKED_VALUES = ("***MASKED***", "XXXXXX1234", None)


@pytest.fixture(scope="module")
def curated(spark, tmp_path_factory) -> Warehouse:
    """Return a warehouse with a user who moves to the south region between two rentals, and an unknown user's rental."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("curated")))
    users = [user(), user(loaded=march(5), region="south")]
    rentals = [
        rental("before"),
        rental("after", march(6)),
        rental("stranger", user_id="U9"),
    ]
    require_success(curate_loads(warehouse, frames_by_domain(spark, users + rentals)))
    return warehouse


@pytest.mark.parametrize(
    ("role", "seen", "rentals"),
    [
        ("SYSADMIN", UNMASKED_VALUES, ["after", "before", "stranger"]),
        ("PIPELINE", UNMASKED_VALUES, ["after", "before", "stranger"]),
        (
            "ANALYST",
            ("ro***@example.org", *UNMASKED_VALUES[1:]),
            ["after", "before", "stranger"],
        ),
        ("OPS_NORTH", MASKED_VALUES, ["before"]),
        ("OPS_SOUTH", MASKED_VALUES, ["after"]),
        ("sysadmin", MASKED_VALUES, ["after", "before", "stranger"]),
    ],
)
def test_applies_row_filters_and_column_masks_by_role(curated, role, seen, rentals):
    email, phone, latitude = seen
    assert set(
        values(read_as(curated, "curated/dim_user", role), "email", "phone")
    ) == {(email, phone)}
    facts = read_as(curated, "curated/fact_rental", role)
    assert values(facts, "rental_id", "start_lat") == [
        (rental_id, latitude) for rental_id in rentals
    ]


@pytest.mark.parametrize("role", ["ops_north", "OPS_WEST"])
def test_unknown_regional_role_sees_no_rows(curated, role):
    assert read_as(curated, "curated/dim_user", role).isEmpty()
    assert read_as(curated, "curated/fact_rental", role).isEmpty()
    with pytest.raises(PermissionError):
        read_as(curated, "validated/users", role)


def test_stored_rows_stay_unmasked(curated):
    assert set(values(curated.curated[USERS].read(), "email", "phone")) == {
        UNMASKED_VALUES[:2]
    }


@pytest.mark.parametrize(
    ("role", "table"), [("ANALYST", "raw/rejects"), ("OPS_EAST", "validated/rentals")]
)
def test_denies_access_to_layers_that_cannot_be_masked_or_filtered(
    curated, role, table
):
    with pytest.raises(PermissionError):
        read_as(curated, table, role)


def test_reports_inherit_access_policy(curated):
    assert values(
        catalog.report(curated, "user_version_history", "OPS_SOUTH"), "region", "email"
    ) == [("south", "***MASKED***")]
    assert values(
        catalog.report(curated, "rentals_per_day", "OPS_NORTH"), "rentals"
    ) == [1]


def test_views_use_most_recently_registered_role(spark, curated):
    assert "raw_users" in register_views(curated, "SYSADMIN")
    register_views(curated, "OPS_NORTH")
    joined_df = spark.sql(
        "SELECT * FROM curated_fact_rental JOIN curated_dim_user USING (user_sk)"
    )
    assert values(joined_df, "rental_id", "email") == [("before", "***MASKED***")]
    with pytest.raises(AnalysisException):
        spark.table("raw_users")
