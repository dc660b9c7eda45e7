"""Test casts, exact arithmetic and masking. The malformed strings and personal data are synthetic."""

import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col

from spokehouse.functions import casts, masks
from spokehouse.functions.numeric import (
    exact_mean,
    money_difference,
    sum_money,
    percentage,
)
from tests.builders import make_df

NOON = datetime(2025, 3, 9, 12, 5)

CAST_CASES = {
    "number": (
        casts.NUMBER,
        {
            "-3": -3.0,
            ".5": 0.5,
            "5.": 5.0,
            " +1.25e4 ": 12500.0,
            "1E-2": 0.01,
            "1e-999": 0.0,
            "1.7e308": 1.7e308,
        },
        [
            "1,5",
            "1d",
            "2f",
            "0x10",
            "NaN",
            "inf",
            "-Infinity",
            "1e999",
            "1e",
            ".",
            "--1",
            "1 2",
            "\t1",
            "1\n",
            "٣",
        ],
    ),
    "integer": (
        casts.INTEGER,
        {
            " 007 ": 7,
            "10.5": 11,
            "-10.5": -11,
            "-0.4": 0,
            "1e2": 100,
            "0.49999999999999999999": 0,
            "1e-999999999": 0,
            "9007199254740993.0": 2**53 + 1,
            "9223372036854775807": 2**63 - 1,
            "-9223372036854775808": -(2**63),
        },
        [
            "9223372036854775808",
            "9223372036854775807.5",
            "1e20",
            "1e999999999",
            "12 km",
            "1L",
            "+",
        ],
    ),
    "boolean": (
        casts.BOOLEAN,
        {
            "TRUE": True,
            " t ": True,
            "Yes": True,
            "on": True,
            "1": True,
            "F": False,
            "oFF": False,
            "0": False,
        },
        ["2", "1.0", "yess", "no thanks", "yeſ"],
    ),
    "date": (
        casts.DATE,
        {
            "2025-03-09": NOON.date(),
            " 03/09/2025 ": NOON.date(),
            "09-mAR-2025": NOON.date(),
            "2024-02-29": date(2024, 2, 29),
            "1582-10-10": date(1582, 10, 10),
        },
        [
            "2025",
            "2025-3-9",
            "2025-02-29",
            "13/01/2025",
            "09-March-2025",
            "09-Mrz-2025",
            "0000-01-01",
            str(NOON),
        ],
    ),
    "time": (
        casts.TIME,
        {
            " 2025-03-09 12:05:00 ": NOON,
            "2025-03-09T12:05:00.25Z": NOON.replace(microsecond=250000),
        },
        [
            "2025-03-09",
            f"{NOON}+01:00",
            f"{NOON}.1234567",
            "2025-03-09 24:00:00",
            "2025-03-09 23:59:60",
            "now",
        ],
    ),
}


@pytest.mark.parametrize("kind", CAST_CASES)
def test_casts_parse_only_supported_formats(spark, kind):
    cast, valid_cases, invalid_inputs = CAST_CASES[kind]
    expected = valid_cases | dict.fromkeys([*invalid_inputs, "", "  ", None])
    # Repartition so the casts run through codegen instead of being constant-folded into the plan.
    df = make_df(spark, "text string", [(text,) for text in expected]).repartition(1)
    result = df.selectExpr("text", f"{cast.sql('text')} AS value")
    assert result.schema["value"].dataType == cast.data_type
    assert dict(result.collect()) == expected


def test_money_is_summed_exactly_and_rounded_half_away_from_zero(spark):
    prices = {
        "half up": [1.005],
        "half down": [-2.675],
        "cancelling": [1e14, 0.005, -1e14],
        "partly null": [0.01, None],
        "all null": [None],
        "huge": [1e300, 1.0],
        "huge and cancelling": [1e15, -1e15, 1.0],
    }
    df = make_df(
        spark,
        "name string, price double",
        [(name, p) for name, amounts in prices.items() for p in amounts],
    )
    totals = df.groupBy("name").agg(sum_money("price"), exact_mean("price")).collect()
    assert {name: (total, mean) for name, total, mean in totals} == {
        "half up": (1.01, 1.01),
        "half down": (-2.68, -2.68),
        "cancelling": (0.01, 0.0),
        "partly null": (0.01, 0.01),
        "all null": (None, None),
        "huge": (1e300, 5e299),
        "huge and cancelling": (1.0, 0.33),
    }


def test_money_difference_avoids_floating_point_error(spark):
    df = make_df(
        spark, "new double, old double", [(1.105, 0.1), (None, 1.0), (1e300, 1.0)]
    )
    assert [row[0] for row in df.select(money_difference("new", "old")).collect()] == [
        1.01,
        None,
        1e300,
    ]


def test_percentage_is_the_exact_quotient_rounded_once(spark):
    rng = random.Random(0)
    pairs = [(rng.randrange(-900, 900), rng.randrange(1, 900)) for _ in range(2000)]
    pairs += [
        (1, 0),
        (1, 800),
        (-1, 800),
        (10**12 - 1, 2 * 10**16),
        (2**63 - 2, 2**63 - 1),
    ]
    df = make_df(spark, "part bigint, whole bigint", pairs).select(
        "part", "whole", percentage("part", "whole")
    )
    for part, whole, percent in df.collect():
        expected = (
            (Decimal(100 * part) / whole).quantize(Decimal("0.01"), ROUND_HALF_UP)
            if whole
            else None
        )
        assert percent == (None if expected is None else float(expected))


def test_masks_count_code_points_and_preserve_nulls(spark):
    expected = {
        "robin@example.org": ("ro***@example.org", "XXXXXX.org"),
        "a@b@example.org": ("a@***@example.org", "XXXXXX.org"),
        "R@x": ("R***@x", "XXXXXXR@x"),
        "🚲🚲🚲@🚲🚲": ("🚲🚲***@🚲🚲", "XXXXXX🚲@🚲🚲"),
        "@": ("***@", "XXXXXX@"),
        "5550101234": ("***MASKED***", "XXXXXX1234"),
        "": ("***MASKED***", "XXXXXX"),
        None: (None, None),
    }
    text_col = col("text")
    df = make_df(spark, "text string", [(value,) for value in expected])
    masked = df.select(
        text_col, masks.mask_email(text_col), masks.mask_phone(text_col)
    ).collect()
    assert {value: (email, phone) for value, email, phone in masked} == expected
