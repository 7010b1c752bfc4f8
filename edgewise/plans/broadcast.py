"""Broadcast join helpers that measure a DataFrame's size before broadcasting it."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from edgewise.plans.frames import estimate_size_bytes
from edgewise.plans.scratch import save

BROADCAST_BYTES_SETTING = "spark.edgewise.broadcastBytes"

_DEFAULT_BROADCAST_BYTES = 32 << 20


class JoinSide(NamedTuple):
    """A staged DataFrame, with a broadcast hint if ``small`` is true."""

    rows: DataFrame
    small: bool


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's maximum broadcast table size in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES)))


def is_auto_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within Spark's auto-broadcast threshold."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def estimate_row_bytes(df: DataFrame) -> int:
    """Estimate the size of one row in bytes, excluding string and array contents."""
    return 8 * (len(df.columns) + 1)


def broadcast_if_small(df: DataFrame, extra_bytes: str = "0") -> JoinSide:
    """Stage a DataFrame and add a broadcast hint if it fits the session's threshold.

    Larger DataFrames are shuffled when joined. Row size is estimated as eight bytes per column,
    plus the SQL expression ``extra_bytes`` for string and array contents.
    """
    saved = save(
        df, size=f"coalesce(sum({estimate_row_bytes(df)}L + {extra_bytes}), 0)"
    )
    is_small = saved.metrics["size"] <= get_broadcast_threshold(df.sparkSession)
    return JoinSide(broadcast(saved.rows) if is_small else saved.rows, is_small)


def prepare_for_join(df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Add a broadcast or merge join hint to ``df`` if ``other_df`` is large.

    In that case ``df`` is measured eagerly, so it should be cheap to compute twice. Otherwise Spark
    would only see how few rows a filter left after shuffling all of ``other_df``. If ``df`` is too
    large to broadcast, use a sort-merge join, whose skewed partitions Spark splits.
    """
    threshold = get_broadcast_threshold(df.sparkSession)
    if estimate_size_bytes(other_df) <= threshold:
        return df
    size_expr = (
        f"coalesce(sum({estimate_row_bytes(df)}L + octet_length(string(struct(*)))), 0)"
    )
    return df.hint(
        "broadcast" if df.selectExpr(size_expr).first()[0] <= threshold else "merge"
    )
