"""Table-level jobs for the corpus operators, each a function of a Spark session and a source.

The input tables are ``documents``, ``labels``, ``benchmark``, ``pages``, ``embeddings`` and
``conversations``. Large outputs are reported as SHA-256 digests, which can be used to compare two
runs or two copies of a corpus.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from edgewise.jobs.film_sql import normalize_text_sql
from edgewise.llm import bpe, toxicity
from edgewise.llm.conversations import repair_conversations, build_repair_report
from edgewise.llm.decontamination import find_contamination
from edgewise.llm.embeddings import find_near_duplicate_vectors
from edgewise.llm.html_text import extract_main_text
from edgewise.llm.licenses import scan_licenses
from edgewise.llm.neighbours import find_nearest_neighbours
from edgewise.llm.secret_scans import GENERIC_RULES, find_secrets
from edgewise.llm.simhash import find_near_duplicates
from edgewise.llm.spelling import group_variants, extract_words
from edgewise.llm.substrings import remove_duplicate_substrings
from edgewise.llm.token_counts import count_tokens
from edgewise.sources.tables import Source, open_tables

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"

# Selects the 25% of documents whose labels are held out from training to evaluate the classifier.
HELD_OUT = "crc32(binary(string(doc_id))) % 4 <=> 2"

_BYTES_PER_CORE = 4 << 20


def resolve_tokenizer_path(name: str) -> str:
    """Resolve a bare file name against ``TOKENIZER_DIR``; return any other path unchanged."""
    return (
        name
        if os.path.dirname(name)
        else os.path.join(os.environ["TOKENIZER_DIR"], name)
    )


def spread(rows: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` only if the table is too small to give each core a file split."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        rows
        if size_bytes >= num_cores * _BYTES_PER_CORE
        else rows.repartition(num_cores, key)
    )


def _load_documents(spark: SparkSession, source: Source) -> DataFrame:
    return spread(open_tables(spark, source)["documents"], "doc_id")


def toxicity_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score every document for toxicity, training on the labels that aren't held out."""
    train_labels_df = open_tables(spark, source)["labels"].where(f"NOT ({HELD_OUT})")
    return toxicity.classify_toxicity(
        _load_documents(spark, source), train_labels_df
    ).selectExpr(
        "doc_id",
        f"{HELD_OUT} AS held_out",
        "score",
        f"int(score >= {toxicity.DEFAULT_THRESHOLD}D) AS predicted",
        "threshold",
        "rejected",
    )


def license_scan(
    spark: SparkSession, source: Source, threshold: float = 0.8
) -> DataFrame:
    """Detect licence texts and notices in each document."""
    return scan_licenses(_load_documents(spark, source), threshold=threshold)


def secret_scan(spark: SparkSession, source: Source) -> DataFrame:
    """Count and locate the credentials in each document."""

    def spans_sql(secrets: str) -> str:
        return f"array_join(transform({secrets}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    kinds = [rule.kind for rule in GENERIC_RULES]
    return find_secrets(_load_documents(spark, source)).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(secrets, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in kinds
        ),
        f"sha2({spans_sql(f'filter(secrets, s -> s.kind IN {tuple(kinds)})')}, 256) AS base_sha256",
        f"{spans_sql('secrets')} AS spans",
    )


def page_texts(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the main text of every web page."""
    return extract_main_text(spread(open_tables(spark, source)["pages"], "page_id"))


def bpe_round_trip(
    spark: SparkSession, source: Source, tokenizer: str = BYTE_TOKENIZER
) -> DataFrame:
    """Encode and decode every document, returning digests of the token ids and decoded text."""
    encoded_df = bpe.encode(
        _load_documents(spark, source),
        resolve_tokenizer_path(tokenizer),
        round_trip=True,
    )
    return encoded_df.selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "reused_bytes",
    )


def substring_dedup(spark: SparkSession, source: Source, window: int = 20) -> DataFrame:
    """Deduplicate substrings by removing word n-grams that occurred earlier in the corpus."""
    return remove_duplicate_substrings(
        _load_documents(spark, source), window
    ).selectExpr("doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256")


SUBSTRING_DEDUP_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), runs AS (
    SELECT doc_id, unnest(range(1, len(words) - 18)) AS start,
           unnest([array_to_string(words[i:i + 19], ' ') FOR i IN range(1, len(words) - 18)]) AS run
    FROM texts
), covered AS (
    SELECT doc_id, unnest(range(start, start + 20)) AS place
    FROM (FROM runs QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, start) > 1)
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    ANTI JOIN covered USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, n_words - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""


def token_counts(
    spark: SparkSession,
    source: Source,
    tokenizer: str = PIECE_TOKENIZER,
    limit: int = 4096,
) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context length ``limit``."""
    counts_df = count_tokens(
        _load_documents(spark, source), resolve_tokenizer_path(tokenizer)
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > limit)


def benchmark_overlap(
    spark: SparkSession, source: Source, window: int = 10
) -> DataFrame:
    """Report each document's n-gram overlap with the benchmark and the items it matches."""
    benchmark_df = open_tables(spark, source)["benchmark"]
    return find_contamination(
        _load_documents(spark, source), benchmark_df, window
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


_WORDS_SQL = rf"""regexp_extract_all(
    {normalize_text_sql("coalesce(text, '')")}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
)"""

BENCHMARK_OVERLAP_SQL = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_WORDS_SQL} AS words, least(len(words), 10) AS n FROM benchmark),
windows AS (
    SELECT item_id, unnest([words[i:i + n - 1] FOR i IN range(1, len(words) - n + 2)]) AS run
    FROM items WHERE n > 0
), runs AS (
    SELECT doc_id, n, unnest(range(1, len(words) - n + 2)) AS start,
           unnest([words[i:i + n - 1] FOR i IN range(1, len(words) - n + 2)]) AS run
    FROM texts, (SELECT DISTINCT n FROM items WHERE n > 0)
), hits AS (
    SELECT doc_id, list_unique(flatten(list(range(start, start + n)))) AS covered,
           list_sort(list_distinct(list(item_id::TEXT))) AS ids
    FROM runs JOIN windows USING (run) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(covered, 0)::BIGINT AS n_hit,
       coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""


def simhash_components(
    spark: SparkSession, source: Source, shingle_words: int = 3, distance: int = 2
) -> DataFrame:
    """Cluster documents whose SimHash fingerprints are within the given Hamming distance."""
    return find_near_duplicates(
        _load_documents(spark, source), shingle_words, distance
    ).selectExpr(
        "doc_id", "format_string('%016x', fingerprint) AS fingerprint", "component_id"
    )


def embedding_components(
    spark: SparkSession, source: Source, threshold: float = 0.98
) -> DataFrame:
    """Cluster each label's vectors by cosine similarity and flag one per cluster to keep."""
    return find_near_duplicate_vectors(
        open_tables(spark, source)["embeddings"], threshold
    ).selectExpr(
        "vec_id",
        "n_links",
        "component_id",
        "vec_id <=> component_id AS kept",
        "audited_recall",
        "audited_vectors",
    )


def conversation_repair(spark: SparkSession, source: Source) -> DataFrame:
    """Report each conversation's structural errors and the minimum-cost edits that fix them."""
    return build_repair_report(
        repair_conversations(open_tables(spark, source)["conversations"])
    )


def embedding_neighbours(
    spark: SparkSession,
    source: Source,
    queries: str = "vec_id % 20 = 0",
    count: int = 20,
) -> DataFrame:
    """Find nearest neighbours by inner product for the vectors matching the ``queries`` filter."""
    embeddings_df = open_tables(spark, source)["embeddings"]
    return find_nearest_neighbours(embeddings_df, embeddings_df.where(queries), count)


def spelling_variants(
    spark: SparkSession, source: Source, shortest: int = 6, rarest: int = 5
) -> DataFrame:
    """Map each likely misspelling in the corpus to its much more frequent canonical spelling."""
    return group_variants(
        extract_words(_load_documents(spark, source), shortest), shortest, rarest
    )
