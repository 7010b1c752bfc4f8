"""Exact set-overlap joins that avoid a quadratic blow-up on frequent members.

All functions take distinct rows of ``owner`` and ``member``. Pairs are found by prefix filtering
(Bayardo, Ma and Srikant, 2007): with each set sorted by ascending member frequency, two sets with
enough overlap must share a member in their prefixes. The most frequent members generate no
candidates and are only looked up for the candidate pairs generated by rarer members.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from edgewise.plans.ordering import RunningTotal, with_ordered_scans
from edgewise.plans.scratch import stage
from edgewise.plans.skew import grid_join, skew_safe_join, with_group_size


def find_shared_members(memberships: DataFrame) -> DataFrame:
    """Return the members shared by each pair ``owner_a < owner_b``, with any member attributes.

    Results are complete for pairs that share at least two members. Pairs that share only one may be
    omitted, which prevents a very frequent member from causing a cross join of its owners.
    """
    with_freq = stage(with_group_size(memberships, "member", "_owners"))
    most_frequent = with_freq.groupBy("owner").agg(
        expr("max(struct(_owners, member)) AS _last")
    )
    prefixes = stage(
        skew_safe_join(with_freq, most_frequent, "owner").where(
            "member != _last.member"
        )
    )
    member_cols = [name for name in memberships.columns if name != "owner"]
    left = prefixes.selectExpr("owner AS owner_a", "_last AS _last_a", *member_cols)
    right = prefixes.selectExpr("owner AS owner_b", "_last AS _last_b", "member")
    prefix_matches = grid_join(left, right, "member").where("owner_a < owner_b")

    # The prefix join can miss only one shared member: the rarer of the two sets' last members.
    probes = prefix_matches.selectExpr(
        "owner_a",
        "owner_b",
        "if(_last_a <= _last_b, owner_b, owner_a) AS owner",
        "least(_last_a, _last_b).member AS member",
    )
    suffix_matches = probes.distinct().join(with_freq, ["owner", "member"])
    columns = ["owner_a", "owner_b", *member_cols]
    return prefix_matches.select(*columns).union(suffix_matches.select(*columns))


def find_similar_sets(
    memberships: DataFrame, min_jaccard: Fraction, min_overlap: int = 1
) -> DataFrame:
    """Return pairs ``owner_a < owner_b`` that meet the ``shared`` and ``jaccard`` thresholds."""
    if not 0 < min_jaccard <= 1:
        raise ValueError("the Jaccard bound must lie above 0 and at most at 1")
    numerator, denominator = min_jaccard.as_integer_ratio()

    def build_required_overlap_sql(size_a: str, size_b: str) -> str:
        """Build SQL for the overlap required at these set sizes, using exact ceiling division."""
        overlap = f"(({size_a} + {size_b}) * {numerator} + {numerator + denominator - 1}) div {numerator + denominator}"
        return f"greatest({overlap}, {min_overlap})"

    df = stage(memberships.select("owner", "member"))
    with_sizes = with_group_size(
        with_group_size(df, "member", "_owners"), "owner", "size"
    )
    ranked = with_ordered_scans(
        with_sizes, ["owner"], ["_owners", "member"], df, rank=RunningTotal()
    )
    ranked = stage(
        ranked.selectExpr("* EXCEPT (rank, _owners)", "size - rank + 1 AS rest")
    )

    # From their first shared member onwards, both sets must have enough members left to reach the
    # required overlap, which is lowest when a set is paired with the smallest eligible set.
    smaller = ranked.where(f"rest >= {build_required_overlap_sql('size', 'size')}")
    larger = ranked.where(
        f"rest >= {min_overlap} AND rest * {denominator} >= size * {numerator}"
    )
    smaller, larger = (
        side.withColumnsRenamed(
            {"owner": name, "size": f"{name}_size", "rest": f"{name}_rest"}
        )
        for side, name in ((smaller, "small"), (larger, "large"))
    )
    required_overlap = build_required_overlap_sql("small_size", "large_size")
    pair_cols = ["small", "large", "small_size", "large_size"]
    candidates = (
        grid_join(smaller, larger, "member")
        .where("small_size < large_size OR (small_size = large_size AND small < large)")
        .where(f"least(small_rest, large_rest) >= {required_overlap}")
        .select(*pair_cols)
        .distinct()
    )
    return (
        candidates.join(df.selectExpr("owner AS small", "member"), "small")
        .join(
            df.selectExpr("owner AS large", "member"), ["large", "member"], "left_semi"
        )
        .groupBy(*pair_cols)
        .agg(count("*").alias("shared"))
        .where(f"shared >= {required_overlap}")
        .selectExpr(
            "least(small, large) AS owner_a",
            "greatest(small, large) AS owner_b",
            "shared",
            "shared / (small_size + large_size - shared) AS jaccard",
        )
    )


def join_common_members(pairs: DataFrame, memberships: DataFrame) -> DataFrame:
    """Join each pair of ``owner_a`` and ``owner_b`` to every ``member`` that they share.

    Memberships also have a ``count``; the result has one owner's as ``count`` and the other's as
    ``other_count``. Only the smaller set of each pair is expanded, so a large set is only probed.
    """
    memberships = stage(memberships)
    set_sizes = memberships.groupBy("owner").agg(count("*").alias("size"))
    with_sizes = pairs
    for side in "ab":
        with_sizes = skew_safe_join(
            with_sizes, set_sizes.toDF(f"owner_{side}", f"_{side}"), f"owner_{side}"
        )
    owner_exprs = (
        "if(_a <= _b, owner_a, owner_b) AS owner",
        "if(_a <= _b, owner_b, owner_a) AS _larger",
    )
    probes = grid_join(
        stage(with_sizes.selectExpr(*pairs.columns, *owner_exprs)), memberships, "owner"
    )
    larger = memberships.selectExpr(
        "owner AS _larger", "member", "count AS other_count"
    )
    shared_members = probes.join(larger, ["_larger", "member"])
    return shared_members.select(*pairs.columns, "member", "count", "other_count")
