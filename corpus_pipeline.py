"""Convert raw documents to training token ids: filter, deduplicate, decontaminate, redact, encode.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
other tables. All stages except the last preserve their input columns. Null and empty texts, null
ids, duplicate rows and extra columns are handled as documented by each stage's operator. Every
stage accepts an empty table.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from edgewise.llm import bpe
from edgewise.llm.decontamination import drop_contaminated
from edgewise.llm.jobs import BYTE_TOKENIZER, HELD_OUT, spread, resolve_tokenizer_path
from edgewise.llm.secret_scans import redact_secrets
from edgewise.llm.simhash import drop_near_duplicates
from edgewise.llm.toxicity import drop_toxic
from edgewise.plans.scratch import SavedFrame, save_and_clean_up
from edgewise.sources.tables import open_tables


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents at or above the toxicity threshold for their language."""
    labels = open_tables(spark, sf_dir)["labels"].where(f"NOT ({HELD_OUT})")
    return drop_toxic(spread(docs, "doc_id"), labels)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, distance=2)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item."""
    return drop_contaminated(docs, open_tables(spark, sf_dir)["benchmark"], window=10)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder, preserving the surrounding text."""
    return redact_secrets(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token ids, with a SHA-256 digest of the decoded text for verification."""
    return bpe.encode(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER), round_trip=True
    ).selectExpr(
        "doc_id",
        "ids",
        "bigint(size(ids)) AS n_tokens",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("secret_scans", remove_secrets),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is written to the shared directory as Parquet and read by the next, so
    losing an executor recomputes at most part of one stage. Only the latest output is kept on disk.
    """
    docs = open_tables(spark, sf_dir)["documents"]
    previous: SavedFrame | None = None
    for _, apply_stage in STAGES:
        checkpoint = save_and_clean_up(partial(apply_stage, spark, docs, sf_dir))
        if previous:
            previous.release()
        docs, previous = checkpoint.rows, checkpoint
    return docs
