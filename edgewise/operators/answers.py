"""Compute the result records for all logged calls that match a query template, in one batch.

Each template is a regular expression that extracts a call's values. Calls are then equi-joined to
the graph on typed keys, so no call needs its own scan and query text is never executed as code.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    count,
    desc,
    expr,
    isnan,
    lit,
    regexp_extract,
    struct,
)

from edgewise.functions.values import to_json_safe
from edgewise.plans.frames import union_all
from edgewise.plans.ordering import RunningTotal, with_ordered_scans
from edgewise.plans.scratch import save, stage
from edgewise.plans.skew import hot_rows, skew_safe_join
from edgewise.sources.store import StoreTransaction

PAGE_RECORDS = 10_000


def parse_matching_calls(
    calls: DataFrame, language: str, pattern: str, **column_types: str
) -> DataFrame:
    """Return the distinct calls whose query text fully matches ``pattern``.

    ``column_types`` gives the column name and SQL type of each capture group, in order.
    """
    anchored_pattern = rf"\A{pattern}\z"
    columns = [
        regexp_extract("query_text", anchored_pattern, group).cast(sql_type).alias(name)
        for group, (name, sql_type) in enumerate(column_types.items(), start=1)
    ]
    matching_calls = calls.where(
        (col("query_language") == language) & col("query_text").rlike(anchored_pattern)
    )
    return matching_calls.select("call_id", *columns).distinct()


def top_n_by_key(
    requests: DataFrame, matches: DataFrame, key: str, order: str
) -> DataFrame:
    """Return the first ``most`` matches for each request's key, with ``slot`` and ``row_count``.

    Matches are ranked once per key, however many requests share it. Each request then joins on
    exactly the row numbers (``slot``) that it returns.
    """
    requested_matches = stage(
        skew_safe_join(matches, requests.where("most > 0").select(key).distinct(), key)
    )
    match_counts = requested_matches.groupBy(key).agg(count("*").alias("matches"))
    ranked = with_ordered_scans(requested_matches, [key], [order], slot=RunningTotal())
    return skew_safe_join(
        _slots(skew_safe_join(requests, match_counts, key)), ranked, [key, "slot"]
    )


def top_n_at_least(
    requests: DataFrame, rows: DataFrame, value: str, order: str
) -> DataFrame:
    """For each request, return the top ``most`` rows whose value is at least its ``bound``.

    Every result is a prefix of the same ranking, so it is computed once. The bounds are sorted
    together with the values, so one running count gives both the row numbers and the match counts.
    """
    saved_requests = save(requests, most="coalesce(max(most), 0)", least="min(bound)")
    rows = rows.where(
        ~isnan(value) & (col(value) >= lit(saved_requests.metrics["least"]))
    )
    if saved_requests.metrics["most"] <= hot_rows(rows.sparkSession):
        rows = rows.orderBy(desc(value), order).limit(saved_requests.metrics["most"])
    union_inputs = [
        rows.selectExpr(
            f"-{value} AS falling", "0 AS asks", f"{order} AS tie", "struct(*) AS row"
        ),
        saved_requests.rows.selectExpr(
            "-bound AS falling", "1 AS asks", "call_id tie", "struct(*) request"
        ),
    ]
    combined = stage(union_all(union_inputs).withColumn("ranking", lit(0)))
    running_counts = stage(
        with_ordered_scans(
            combined,
            ["ranking"],
            ["falling", "asks", "tie"],
            above=RunningTotal("1 - asks"),
        )
    )
    requests_with_counts = running_counts.where("asks = 1").selectExpr(
        "request.*", "above AS matches"
    )
    ranked = running_counts.where("asks = 0").selectExpr("row.*", "above AS slot")
    return _slots(requests_with_counts).join(ranked, "slot")


def _slots(requests: DataFrame) -> DataFrame:
    """Explode each request into one row per result record, in pages to limit array sizes."""
    page_end = f"least(first + {PAGE_RECORDS - 1}, int(row_count))"
    return (
        requests.selectExpr(
            "* EXCEPT (most, matches)", "least(most, matches) AS row_count"
        )
        .where("row_count > 0")
        .selectExpr(
            "*", f"explode(sequence(1, int(row_count), {PAGE_RECORDS})) AS first"
        )
        .selectExpr("* EXCEPT (first)", f"explode(sequence(first, {page_end})) AS slot")
    )


def write_paged_envelopes(
    transaction: StoreTransaction,
    requests: DataFrame,
    records: DataFrame,
    start_time: float,
) -> None:
    """Write paginated response envelopes for records with ``call_id``, ``slot`` and ``row_count``.

    An envelope holds a call's first ``PAGE_RECORDS`` values of ``record``. The rest are written to
    the JSON table ``continuations``, one line per additional ``page``. The envelope's metadata
    includes the total number of ``pages``.
    """
    record = to_json_safe(col("record"), records.schema["record"].dataType).alias(
        "record"
    )
    sorted_entries = array_sort(
        collect_list(struct("slot", record)), lambda a, b: a.slot - b.slot
    )
    page_index = expr(f"(slot - 1) div {PAGE_RECORDS} AS page")
    pages = records.groupBy("call_id", "row_count", page_index)
    pages = stage(pages.agg(sorted_entries["record"].alias("data")))
    transaction.replace(
        "continuations", pages.where("page > 0").drop("row_count"), "json"
    )
    results = requests.select("call_id").join(
        pages.where("page = 0"), "call_id", "left"
    )
    page_count = expr(f"greatest(ceil(row_count / {PAGE_RECORDS}), 1)")
    write_envelopes(transaction, results.withColumn("pages", page_count), start_time)


def write_envelopes(
    transaction: StoreTransaction, results: DataFrame, start_time: float
) -> None:
    """Write each call's ``data``, ``row_count`` and any error to the JSON table ``envelopes``.

    The calls run as one batch, so all report the same milliseconds elapsed since ``start_time``.
    """
    elapsed_ms = int((time.monotonic() - start_time) * 1000)
    optional_cols = [
        name for name in ("pages", "error", "error_type") if name in results.columns
    ]
    metadata = [
        f"{elapsed_ms}L AS execution_time",
        "coalesce(row_count, 0) AS row_count",
        *optional_cols,
    ]
    envelopes = results.selectExpr(
        "call_id",
        "coalesce(data, array()) AS data",
        f"struct({', '.join(metadata)}) AS metadata",
    )
    transaction.replace("envelopes", envelopes, "json")
