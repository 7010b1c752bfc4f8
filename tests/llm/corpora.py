"""Small test corpora. All texts are synthetic, and many are deliberate edge cases."""

import random
import re

from edgewise.sources.tables import create_local_df
from tests.helpers import physical_plan

# Internal and output column names of the operators, which may collide with input columns.
CONFLICTING_COLUMNS = (
    "key score secrets ids words hits source variant block bits candidates fingerprint "
    "component_id toxic size count threshold new_text license id known"
).split()


def prose(seed, num_words):
    """Generate synthetic text. Different seeds rarely produce the same word n-grams."""
    rng = random.Random(seed)
    syllables = "ka lo mi nu pe ra so tu vé ñi ash or en ul ist".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n\x0b\x0c\r ",
    "One",
    "Two WORDS",
    "İSTANBUL \u212a ÄÖ Σς a\x00b no\xa0break\x85next\x1cfield\u2028line \ufeffmark",
    "漢字のテキスト。" * 90,
    "\U0001f600 family \U0001f468\u200d\U0001f469 e\u0301 ▁low▁ <s> </s> <unk> <0x41>",
    "it's  we'll\n\n  <|endoftext|>x <|endoftext|> 1234567 '''s",
    "again " * 300,
    "again " * 300,
    prose(0, 30_000),
    "x" * 70_000,
]

# The last rows cover an exact duplicate, a duplicate id with different text, and null ids.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, -3),
    (2**62 - 1, prose(1, 40)),
    (-(2**63), prose(2, 40)),
]
EDGE_CASE_ROWS += [(50, prose(3, 40))] * 2 + [(51, prose(4, 40)), (51, prose(5, 40))]
EDGE_CASE_ROWS += [(None, prose(6, 40)), (None, prose(7, 40))]


def documents(spark, rows):
    """Build a DataFrame from (id, text) rows, adding the standard and conflicting columns."""
    docs_df = create_local_df(spark, rows, "doc_id long, text string").selectExpr(
        "*",
        "if(doc_id % 2 = 0, 'xx', NULL) AS lang",
        "bigint(length(text)) AS n_chars",
        "1 AS `odd.name`",
        *(f"'own' AS {name}" for name in CONFLICTING_COLUMNS),
    )
    return docs_df.coalesce(3)


def assert_columns_preserved(result_df, docs_df):
    assert result_df.dtypes == docs_df.dtypes
    rows = result_df.collect()
    assert all(row[name] == "own" for row in rows for name in CONFLICTING_COLUMNS)
    assert all(
        row.n_chars == (None if row.text is None else len(row.text)) for row in rows
    )
    return [(row.doc_id, row.text) for row in rows]


def assert_native_plan(df):
    assert not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", physical_plan(df)
    )
