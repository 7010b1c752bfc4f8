"""Repair the structure of chat transcripts with a minimum-cost sequence of edits.

A valid conversation is either empty, or an optional system turn followed by user/assistant pairs.
Roles are identified by their first letter. A turn's fault is the first of these that applies:

- ``blank``: its text contains only ASCII whitespace;
- ``duplicate``: an earlier turn has the same role and text;
- ``truncated``: its last non-whitespace character is not one of ``.!?``.

The edit costs are 0 to Keep a turn, 3 to Rerole it as user or assistant, 4 to Delete it, and 3 to
Insert an empty one. Blank and duplicate turns must be deleted, and retaining a truncated turn
costs an extra 3.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache
from hashlib import sha256
from itertools import groupby, pairwise
from math import ceil
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from edgewise.llm.kernels import turn_edits
from edgewise.llm.tasks import map_groups, map_shards, map_slices
from edgewise.plans.broadcast import broadcast_if_small
from edgewise.plans.frames import union_all
from edgewise.plans.scratch import stage
from edgewise.plans.skew import skew_safe_join
from edgewise.session import get_parallelism

COUNT_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

_PART_SCHEMA = f"""
    conv_id long, part int, {", ".join(f"{name} long" for name in COUNT_COLUMNS)}, audit string,
    messages array<struct<turn: long, role: string, text: string, edit: string>>
"""
_SORT_COLUMNS = ("conv_id", "turn", "role", "text")
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
# The last character that isn't a space, tab, line feed, vertical tab, form feed or carriage return.
_LAST_CHAR_SQL = "right(trim(TRAILING string(X'20090A0B0C0D') FROM text), 1)"
# Per-turn memory overhead in a task, excluding the text.
_TURN_BYTES = 200
_MAX_COUNT = 2**63 - 1


def repair_conversations(turns: DataFrame, part_bytes: int = 4 << 20) -> DataFrame:
    """Repair conversations from rows of an integer ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns one row per ``part`` of a conversation, with the repaired ``messages``, the one-letter
    edit codes as ``audit``, their ``cost``, and counts of each fault, of ``gaps`` in the turn
    numbers and of ``illegal`` role transitions. Ties in cost go to the repair whose audit sorts
    first. ``explode_repaired_turns`` and ``build_repair_report`` consume these rows.

    A conversation of up to ``part_bytes`` is a single part, flagged as ``whole``. A larger one is
    split into parts of about that size, which are repaired in parallel with an identical result.

    Turns are ordered by number, nulls first, and then by role and text. A null role or text is
    treated as empty, a repeated row is a duplicate, and rows with a null id form one conversation.
    Other columns are ignored, and empty input gives an empty result.
    """
    rows = turns.selectExpr(
        "bigint(conv_id) AS conv_id",
        "bigint(turn) AS turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    ).selectExpr("*", f"{_LAST_CHAR_SQL} AS ending", "xxhash64(conv_id) AS route")
    sizes = rows.groupBy("route").agg(
        expr(f"sum(octet_length(text) + {_TURN_BYTES}) AS size")
    )
    large_routes = broadcast_if_small(sizes.where(col("size") > part_bytes)).rows
    large_bytes = large_routes.selectExpr("sum(size)").first()[0]

    small_convs = rows.join(large_routes, "route", "left_anti") if large_bytes else rows
    single_part = map_shards(
        small_convs, _repair_whole_conversations, _PART_SCHEMA, 1024
    ).withColumn("whole", lit(True))
    if not large_bytes:
        return single_part
    num_parts = max(get_parallelism(turns.sparkSession), ceil(large_bytes / part_bytes))
    multi_part = _repair_in_parts(
        _range_partition_turns(rows.join(large_routes, "route", "left_semi"), num_parts)
    )
    return single_part.union(multi_part.withColumn("whole", lit(False)))


def explode_repaired_turns(parts: DataFrame) -> DataFrame:
    """Return one row per repaired turn; ``conv_id``, ``part`` and ``place`` define the order.

    ``edit`` is the edit that produced the turn. ``turn`` is its original number, null if inserted.
    """
    exploded = parts.selectExpr(
        "conv_id", "part", "posexplode(messages) AS (place, message)"
    )
    return exploded.select("conv_id", "part", "place", "message.*")


def build_repair_report(parts: DataFrame) -> DataFrame:
    """Return each conversation's counts, ``audit`` and digest of its repaired ``role:text`` lines.

    Partial digests can't be merged, so the lines of a multi-part conversation are streamed through
    a single task, one part at a time. The gap count is capped at the maximum long value.
    """
    lines_sql = (
        "array_join(transform(messages, m -> concat(m.role, ':', m.text)), char(10))"
    )
    parts = parts.selectExpr(
        "conv_id", "part", "whole", *COUNT_COLUMNS, "audit", f"{lines_sql} AS lines"
    )
    single_part = parts.where("whole").selectExpr(
        "conv_id", *COUNT_COLUMNS, "audit", "sha2(lines, 256) AS repaired_sha256"
    )
    multi_part = (
        parts.where("NOT whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return single_part.union(
        multi_part.mapInArrow(_merge_part_reports, single_part.schema)
    )


def _merge_part_reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )
    for conv_id, parts in groupby(rows, itemgetter("conv_id")):
        totals, audits, digest, separator = (
            dict.fromkeys(COUNT_COLUMNS, 0),
            [],
            sha256(),
            b"",
        )
        for part in parts:
            totals = {
                name: min(totals[name] + part[name], _MAX_COUNT)
                for name in COUNT_COLUMNS
            }
            audits.append(part["audit"])
            if part["lines"]:
                digest.update(separator + part["lines"].encode())
                separator = b"\n"
        report = {
            **totals,
            "audit": "".join(audits),
            "repaired_sha256": digest.hexdigest(),
        }
        columns = {name: [value] for name, value in report.items()}
        yield pa.record_batch({"conv_id": pa.array([conv_id], pa.int64()), **columns})


def _repair_whole_conversations(shard: pa.Table) -> list:
    shard = shard.sort_by(
        [(name, "ascending") for name in _SORT_COLUMNS], null_placement="at_start"
    )
    # Memoize, since most conversations share a few patterns of roles and faults.
    cheapest_edits = cache(turn_edits.cheapest_edits)
    parts = []
    for conv_id, rows in groupby(_rows(shard, *_SORT_COLUMNS, "ending"), itemgetter(0)):
        turns, seen, encoded_turns = [], set(), []
        for _, turn_number, role, text, last_char in rows:
            turns.append((turn_number, role, text))
            encoded_turns.append(
                turn_edits.encode_turn(role, last_char, (role, text) in seen)
            )
            seen.add((role, text))
        symbols = "".join(encoded_turns)
        edits, cost, _ = cheapest_edits(symbols)
        messages = _apply_edits(turns, edits, turn_edits.START)
        parts.append(
            (conv_id, 0, *_count_faults(turns, symbols), cost, edits, messages)
        )
    return _columns(parts)


def _range_partition_turns(df: DataFrame, parts: int) -> DataFrame:
    """Partition turns into similar-sized ranges, adding ``part`` and an increasing ``place``."""
    # Materialized row ids break ties between identical rows and are stable across task retries.
    with_row_ids = stage(df.withColumn("place", monotonically_increasing_id()))
    partitioned = with_row_ids.repartitionByRange(
        parts, *_SORT_COLUMNS, "place"
    ).sortWithinPartitions(*_SORT_COLUMNS)
    position_columns = {
        "part": spark_partition_id(),
        "place": monotonically_increasing_id(),
    }
    return stage(
        partitioned.withColumns({**position_columns, "route": struct("conv_id")})
    )


def _repair_in_parts(turns: DataFrame) -> DataFrame:
    """Repair large conversations by checkpointing the dynamic program after each part.

    The per-conversation task needs only a cost matrix from each part in the backward pass, and a
    state transition table in the forward pass.
    """
    key_columns = ["route", "part"]
    key_schema = "route struct<conv_id: long>, part int"
    hashed = turns.withColumn(
        "said", expr("sha2(concat(sha2(role, 256), text), 256)")
    ).drop("text")
    first_occurrences = hashed.groupBy("route", "said").agg(
        F.min("place").alias("first_place")
    )
    flagged = skew_safe_join(hashed, first_occurrences, ["route", "said"])
    flagged = flagged.withColumn("repeated", expr("place > first_place")).drop("said")
    summary_schema = f"{key_schema}, symbols string, matrix array<array<double>>, turn long, role string"
    summaries = stage(map_groups(flagged, key_columns, _summarize_part, summary_schema))

    checkpoint_schema = f"{key_schema}, after array<double>, turn long, role string"
    checkpoints = map_groups(
        summaries.drop("symbols"), ["route"], _compute_checkpoints, checkpoint_schema
    )
    plans = stage(
        summaries.select(*key_columns, "symbols").join(checkpoints, key_columns)
    )
    repartitioned = plans.repartition(get_parallelism(turns.sparkSession), *key_columns)
    exit_states = map_slices(
        repartitioned,
        _compute_exit_states,
        f"{key_schema}, exits array<int>",
        heavy="symbols",
    )
    entry_states = map_groups(
        exit_states, ["route"], _compute_entry_states, f"{key_schema}, state int"
    )
    # Prepend each part's plan as a header row; a join would duplicate it on every turn.
    with_headers = union_all(
        [plans.join(entry_states, key_columns).withColumn("place", lit(-1)), turns]
    )
    return map_groups(with_headers, key_columns, _repair_part, _PART_SCHEMA)


def _summarize_part(part: pa.Table) -> list:
    part = part.sort_by("place")
    encoded_turns = (
        turn_edits.encode_turn(*row)
        for row in _rows(part, "role", "ending", "repeated")
    )
    symbols = "".join(encoded_turns)
    ((route, part_id, last_turn, last_role),) = _rows(
        part[-1:], "route", "part", "turn", "role"
    )
    return _columns(
        [
            (
                route,
                part_id,
                symbols,
                turn_edits.build_transfer_matrix(symbols),
                last_turn,
                last_role,
            )
        ]
    )


def _compute_checkpoints(outlines: pa.Table) -> list:
    """Return each part's suffix costs and the last turn of the preceding part."""
    outlines, costs, suffix_costs = (
        outlines.sort_by("part"),
        turn_edits.AT_THE_END,
        [None],
    )
    for i in reversed(range(1, len(outlines))):
        costs = turn_edits.apply_transfer_matrix(outlines["matrix"][i].as_py(), costs)
        suffix_costs.append(costs)
    prev_turn_columns = (
        [None, *outlines[name].to_pylist()[:-1]] for name in ("turn", "role")
    )
    return [outlines["route"], outlines["part"], suffix_costs[::-1], *prev_turn_columns]


def _compute_exit_states(plans: pa.RecordBatch) -> list:
    exit_states = [
        [
            turn_edits.cheapest_edits(symbols, state, suffix_costs)[2]
            for state in turn_edits.STATES
        ]
        for symbols, suffix_costs in _rows(plans, "symbols", "after")
    ]
    return [plans["route"], plans["part"], exit_states]


def _compute_entry_states(parts: pa.Table) -> list:
    parts = parts.sort_by("part")
    states = [turn_edits.START]
    for exit_states in parts["exits"]:
        states.append(exit_states[states[-1]].as_py())
    return [parts["route"], parts["part"], states[:-1]]


def _repair_part(part: pa.Table) -> list:
    part = part.sort_by("place")
    (plan,) = part[:1].to_pylist()
    prev_turn, *turns = _rows(part, "turn", "role", "text")
    edits, cost, _ = turn_edits.cheapest_edits(
        plan["symbols"], plan["state"], plan["after"]
    )
    fault_counts = _count_faults(
        turns if plan["role"] is None else [prev_turn, *turns], plan["symbols"]
    )
    messages = _apply_edits(turns, edits, plan["state"])
    return _columns(
        [(plan["route"]["conv_id"], plan["part"], *fault_counts, cost, edits, messages)]
    )


def _count_faults(turns: Sequence[tuple], symbols: str) -> tuple[int, ...]:
    """Return the values of all ``COUNT_COLUMNS`` except ``cost``.

    ``turns`` may start with the last turn of the preceding part.
    """
    turn_numbers = (number for number, _, _ in turns if number is not None)
    gaps = sum(max(curr - prev - 1, 0) for prev, curr in pairwise(turn_numbers))
    illegal = sum(
        a[1][:1] + b[1][:1] not in _VALID_ROLE_TRANSITIONS for a, b in pairwise(turns)
    )
    unusable_counts = symbols.count(turn_edits.BLANK), symbols.count(
        turn_edits.DUPLICATE
    )
    return (
        min(gaps, _MAX_COUNT),
        *unusable_counts,
        sum(map(str.isupper, symbols)),
        illegal,
    )


def _apply_edits(turns: Sequence[tuple], edits: str, state: int) -> list[tuple]:
    remaining_turns = iter(turns)
    awaiting_reply = state == turn_edits.ASKED
    messages = []
    for edit in edits:
        turn_number, role, text = (
            (None, "", "") if edit == "I" else next(remaining_turns)
        )
        if edit in "IR":
            role = "assistant" if awaiting_reply else "user"
        if edit != "D":
            messages.append((turn_number, role, text, edit))
            awaiting_reply = role[0] == "u"
    return messages


def _rows(table: pa.Table | pa.RecordBatch, *names: str) -> Iterator[tuple]:
    return zip(*(table[name].to_pylist() for name in names))


def _columns(rows: Sequence[tuple]) -> list[list]:
    return list(map(list, zip(*rows)))
