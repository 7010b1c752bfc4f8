import pytest

from edgewise.llm.documents import KeySet, left_join_details, inner_join_details
from edgewise.plans.broadcast import BROADCAST_BYTES_SETTING
from edgewise.session import scoped_settings
from tests.helpers import assert_same_rows

# Keys are 64 apart, so each maps to a separate bitmap block at the same bit offset.
KEYS = range(-64_000, 64_000, 64)
MEMBER_KEYS = KEYS[::10]


def make_key_df(spark, keys):
    return spark.range(keys.start, keys.stop, keys.step, 2).selectExpr("id AS key")


@pytest.mark.parametrize(
    ("bound", "fewest_bypassing", "most_bypassing"),
    [(1 << 20, 1800, 1800), (1000, 1500, 1799), (-1, 0, 0)],
    ids=["broadcast", "screened", "shuffled"],
)
def test_key_set_is_exact_for_every_join_strategy(
    spark, bound, fewest_bypassing, most_bypassing
):
    texts = make_key_df(spark, KEYS)
    members = make_key_df(spark, MEMBER_KEYS)
    details = members.selectExpr("key", "-key AS detail")
    with_colliding_cols = texts.selectExpr("key", "1 AS slot", "2 AS bits")
    with scoped_settings(spark, {BROADCAST_BYTES_SETTING: bound}):
        key_set = KeySet(members)
    assert fewest_bypassing <= key_set.split(texts, "key")[1].count() <= most_bypassing
    assert_same_rows(
        key_set.only(with_colliding_cols, "key"), [(key, 1, 2) for key in MEMBER_KEYS]
    )
    unmatched_keys = [key for key in KEYS if key not in MEMBER_KEYS]
    assert_same_rows(
        key_set.without(with_colliding_cols, "key"),
        [(key, 1, 2) for key in unmatched_keys],
    )
    matched_rows = [(key, -key) for key in MEMBER_KEYS]
    assert_same_rows(inner_join_details(texts, details, key_set), matched_rows)
    assert_same_rows(
        left_join_details(texts, details, key_set),
        matched_rows + [(key, None) for key in unmatched_keys],
    )
