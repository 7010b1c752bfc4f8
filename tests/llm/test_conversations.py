"""Test conversation repair against exhaustive search. All chat turns are synthetic."""

import random
from itertools import product

import pytest

from edgewise.llm.conversations import (
    repair_conversations,
    build_repair_report,
    explode_repaired_turns,
)
from edgewise.llm.kernels import turn_edits
from edgewise.sources.tables import create_local_df
from tests.helpers import assert_same_rows, physical_plan
from tests.llm import plain_versions as plain

ROLES = (
    ["user"] * 4
    + ["assistant"] * 4
    + ["system", "tool", "unknown", "User", "", " ", None]
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "\xa0",
    "Yes.",
    "Yes.",
    "Why? \n",
    "cut of",
    "好。",
    "😀",
]


def table(spark, rows):
    turns = create_local_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    colliding_cols = (
        "route",
        "ending",
        "part",
        "place",
        "size",
        "whole",
        "audit",
        "cost",
        "`odd.name`",
    )
    return turns.selectExpr("*", *(f"'own' AS {name}" for name in colliding_cols))


def generate_conversation(rng, conv_id, length):
    for index in range(length):
        turn = rng.choice([index] * 6 + [index + 3, index - 1, None])
        text = f"Line {rng.randrange(3 * length)}{rng.choice('..!? ')}"
        yield conv_id, turn, rng.choice(ROLES), rng.choice([text] * 9 + EDGE_CASE_TEXTS)


def encode_turn_symbols(turns):
    return "".join(
        turn_edits.encode_turn(role, text[-1:], fault == "duplicate")
        for role, text, fault in turns
    )


def test_short_conversation_repairs_match_exhaustive_search():
    turn_types = [("user", "", "blank"), ("user", "a.", "duplicate")]
    turn_types += [
        (role, "a.", None) for role in ("system", "user", "assistant", "tool")
    ]
    turn_types += [(role, "a", "truncated") for role in ("system", "user", "assistant")]
    for length in range(4):
        for turns in product(turn_types, repeat=length):
            cost, audit, _ = expected = min(plain.enumerate_repairs(turns))
            assert turn_edits.cheapest_edits(encode_turn_symbols(turns))[:2] == (
                audit,
                cost,
            )
            assert plain.find_cheapest_repair(turns) == expected


def test_long_conversation_computes_cost_vectors_one_block_at_a_time(monkeypatch):
    rng = random.Random(1)
    original_walk = turn_edits._walk
    block_sizes = []
    turns = [(rng.choice(ROLES) or "", rng.choice(["a.", "a"]) * i) for i in range(900)]
    annotated = plain.annotate_faults(turns)

    def spy_walk(block, *args):
        block_sizes.append(len(block))
        return original_walk(block, *args)

    monkeypatch.setattr(turn_edits, "_walk", spy_walk)
    cost, audit, _ = plain.find_cheapest_repair(annotated)
    assert turn_edits.cheapest_edits(encode_turn_symbols(annotated))[:2] == (
        audit,
        cost,
    )
    assert block_sizes == [30] * 30


def test_repairs_example_conversation_with_one_shuffle(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hello?"),
        (1, 2, "user", "Hello?"),
        (1, 5, "user", "Hi!"),
        (1, 6, "user", "Goodbye."),
    ]
    parts = repair_conversations(table(spark, rows))
    assert [row[3:] for row in sorted(explode_repaired_turns(parts).collect())] == [
        (0, "system", "Be brief.", "K"),
        (1, "user", "Hello?", "K"),
        (None, "assistant", "", "I"),
        (5, "user", "Hi!", "K"),
        (6, "assistant", "Goodbye.", "R"),
    ]
    report = build_repair_report(parts)
    assert report.first()[:-1] == (1, 2, 0, 1, 0, 3, 10, "KKDIKR")
    assert physical_plan(report).count(") Exchange") == 1


@pytest.mark.parametrize("part_bytes", [4 << 20, 3000])
def test_edge_cases_match_reference_with_and_without_splitting(spark, part_bytes):
    rng = random.Random(2)
    lengths = {
        None: 30,
        -1: 400,
        2**63 - 1: 25,
        **{i: rng.randint(1, 12) for i in range(150)},
    }
    rows = [
        row
        for conv_id, length in lengths.items()
        for row in generate_conversation(rng, conv_id, length)
    ]
    rows += [(200, 7, "user", "Again.")] * 300 + [(201, None, None, None)] * 40
    rows += [
        (202, 0, "user", "word " * 10_000 + "."),
        (202, 10**15, "assistant", "Fine."),
    ]
    rng.shuffle(rows)

    parts = repair_conversations(table(spark, rows), part_bytes).cache()
    assert_same_rows(build_repair_report(parts), plain.build_repair_reports(rows))
    part_counts = dict(parts.groupBy("conv_id").count().collect())
    if part_bytes == 3000:
        assert part_counts[-1] > 10 and part_counts[200] > 10 and part_counts[0] == 1
    else:
        assert set(part_counts.values()) == {1}
    parts.unpersist()


def test_gap_count_is_capped_at_max_long(spark):
    rows = [(1, -(2**63), "user", "Well?"), (1, 2**63 - 1, "assistant", "Yes.")]
    assert (
        build_repair_report(repair_conversations(table(spark, rows))).first().gaps
        == 2**63 - 1
    )


def test_empty_input_returns_no_rows(spark):
    parts = repair_conversations(table(spark, []))
    assert (
        build_repair_report(parts).collect()
        == explode_repaired_turns(parts).collect()
        == []
    )
