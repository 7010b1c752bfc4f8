"""Test exact percentiles against a reference implementation that sorts each group."""

import math
import random
from fractions import Fraction

import pytest

from edgewise.operators import percentiles
from edgewise.operators.percentiles import exact_percentiles
from edgewise.plans.broadcast import BROADCAST_BYTES_SETTING
from edgewise.plans.skew import HOT_ROWS_SETTING
from edgewise.session import scoped_settings
from edgewise.sources.tables import create_local_df
from tests.helpers import assert_same_rows, collect_operator_row_counts

PERCENTILES = [0, 7, 33.3, 50, 99.9, 100]
SETTINGS = {
    "lists": {},
    "histograms": {HOT_ROWS_SETTING: 20},
    "shuffled histograms": {HOT_ROWS_SETTING: 20, BROADCAST_BYTES_SETTING: 0},
}


def reference_percentiles(key, values):
    values = sorted(
        value for value in values if value is not None and not math.isnan(value)
    )
    for percentile in PERCENTILES if values else ():
        quantile = Fraction(str(percentile)) / 100
        rank = (len(values) - 1) * quantile
        lower = values[math.floor(rank)]
        upper = values[math.ceil(rank)]
        if math.isinf(lower) or math.isinf(upper):
            continuous = lower + upper
        else:
            continuous = float(
                Fraction(lower) + (Fraction(upper) - Fraction(lower)) * (rank % 1)
            )
        discrete = values[max(math.ceil(len(values) * quantile), 1) - 1]
        yield key, float(percentile), len(values), discrete, continuous


def make_value_groups(value_type):
    rng = random.Random(1)
    if value_type == "long":
        extremes = [-(2**63), 2**63 - 1]
        wide = [
            rng.choice([-1, 1]) * rng.getrandbits(rng.randrange(63))
            for _ in range(5000)
        ]
        narrow = [2**60 + rng.randrange(9000) for _ in range(4000)]
    else:
        extremes = [-1.7e308, 1.7e308]
        wide = [
            rng.choice([-1, 0, 1]) * 10 ** rng.uniform(-320, 300) for _ in range(5000)
        ]
        wide += [math.nan, math.inf, -math.inf] * 3
        narrow = [-1 - rng.randrange(9000) * 2**-52 for _ in range(4000)]
    ties = [7] * 3000 + [8]
    return {
        "wide": wide,
        None: narrow + extremes,
        "alike": ties,
        "ends": extremes,
        "no": [None],
    }


@pytest.mark.parametrize(
    ("value_type", "plan"),
    [*(("long", plan) for plan in SETTINGS), ("double", "histograms")],
)
def test_percentiles_match_reference(spark, value_type, plan):
    groups = make_value_groups(value_type)
    rows = [(key, value) for key, values in groups.items() for value in values]
    df = create_local_df(spark, rows, f"value string, group {value_type}")
    with scoped_settings(spark, SETTINGS[plan]):
        result = exact_percentiles(df, ["value"], "group", PERCENTILES)
    result = result.withColumn("per_cent", result.per_cent.cast("double"))
    assert_same_rows(
        result,
        [row for group in groups.items() for row in reference_percentiles(*group)],
    )


def test_hot_group_is_not_sorted_or_collected(spark, monkeypatch):
    row_counts = []
    original_narrowed = percentiles._narrowed

    def narrowed_spy(*args):
        row_counts.extend(collect_operator_row_counts(original_narrowed(*args)))
        return original_narrowed(*args)

    monkeypatch.setattr(percentiles, "_narrowed", narrowed_spy)
    df = spark.range(0, 1_000_000, 1, 2).selectExpr("id * id AS square", "0 AS key")
    with scoped_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result = exact_percentiles(df, ["key"], "square", [50])
        assert (
            max(n for name, n in collect_operator_row_counts(result) if "Join" in name)
            == 0
        )
    assert result.first().discrete == 499_999**2
    assert row_counts and max(n for name, n in row_counts if "Aggregate" in name) < 3000


def test_traversal_percentiles_with_and_without_grouping(tiny):
    years = tiny.E(labels=["KNOWS"]).values("since").percentiles(50, 75)
    assert_same_rows(years, [(50, 7, 2020, 2020.0), (75, 7, 2022, 2021.5)])
    ages = (
        tiny.V()
        .keep(called="name")
        .values("age")
        .percentiles(50)
        .where("called IS NOT NULL")
    )
    assert_same_rows(ages, [("Ada", 50, 2, 30, 30.0), ("Bo", 50, 1, 40, 40.0)])
    with pytest.raises(TypeError):
        tiny.V().values("name").percentiles(50)
    with pytest.raises(ValueError):
        tiny.V().values("age").percentiles(101)
