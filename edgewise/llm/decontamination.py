"""Detect and remove benchmark contamination in training documents, without Python UDFs."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    broadcast,
    col,
    collect_set,
    concat,
    expr,
    flatten,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    transform,
    translate,
    when,
    xxhash64,
)

from edgewise.llm.documents import (
    KeySet,
    left_join_details,
    keyed_texts,
    pack_source_rows,
    unpack_source_rows,
)
from edgewise.llm.spans import find_span_gaps, let
from edgewise.plans.broadcast import broadcast_if_small
from edgewise.plans.scratch import stage

# A word is a run of ASCII letters, digits and non-ASCII characters.
_WORD_CHARACTERS = r"a-zA-Z0-9\x{80}-\x{10FFFF}"
_PREFIX_BUCKETS = 1 << 16
_BLOOM_WORD_BITS = 21


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Find where ``window`` consecutive words of a ``benchmark`` item occur in each document.

    Items have an ``item_id`` and a ``text``. A shorter item is a single window, and an item with no
    words is skipped. Matching ignores ASCII case and punctuation. The result has ``doc_id``,
    ``n_words``, ``hits`` (zero-based word offsets, end exclusive), ``n_hit`` (the number of words
    covered by any hit), and the sorted distinct ``item_ids`` that matched.

    Null and empty texts have no words. Duplicate rows, duplicate ids and null ids each get the
    result for their own text. An item with a null id produces hits but isn't in ``item_ids``.
    """
    gaps = find_span_gaps(col("hits"), col("n_words"))
    clean_word_count = aggregate(
        gaps, lit(0), lambda acc, gap: acc + gap.end - gap.start
    )
    return (
        _scan_for_matches(keyed_texts(docs), benchmark, window)
        .withColumn("copy", expr("explode(sequence(1, copies))"))
        .select(
            "doc_id",
            col("n_words").cast("long"),
            "hits",
            (col("n_words") - clean_word_count).cast("long").alias("n_hit"),
            "item_ids",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop documents with a ``find_contamination`` hit. Rows sharing an id are dropped together."""
    return KeySet(
        _scan_for_matches(keyed_texts(docs), benchmark, window).where("size(hits) > 0")
    ).without(docs)


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Remove each matched word and its trailing punctuation and whitespace, keeping all rows.

    Texts without hits, including nulls, are unchanged. ``n_chars`` is updated for changed texts.
    """
    contaminated = _scan_for_matches(keyed_texts(docs), benchmark, window).where(
        "size(hits) > 0"
    )
    hits_by_variant = expr(
        "map_from_entries(collect_set(struct(variant, hits))) AS variants"
    )
    hits_by_key = stage(contaminated.groupBy("key").agg(hits_by_variant))
    joined = left_join_details(pack_source_rows(docs), hits_by_key, KeySet(hits_by_key))
    hits = expr("variants[xxhash64(text)]")

    def rebuild_text(words: Column) -> Column:
        gaps = find_span_gaps(hits, size(words))
        clean_spans = transform(
            gaps, lambda gap: F.slice(words, gap.start + 1, gap.end - gap.start)
        )
        return array_join(flatten(clean_spans), "")

    leading_separators = regexp_extract("text", f"^[^{_WORD_CHARACTERS}]*", 0)
    words = regexp_extract_all(
        "text", lit(f"[{_WORD_CHARACTERS}]+[^{_WORD_CHARACTERS}]*"), 0
    )
    return unpack_source_rows(
        joined,
        when(hits.isNotNull(), concat(leading_separators, let(words, rebuild_text))),
    )


def _words(text: Column) -> Column:
    lowercased = translate(text, ascii_uppercase, ascii_lowercase)
    return regexp_extract_all(lowercased, lit(f"[{_WORD_CHARACTERS}]+"), 0)


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each distinct ``window`` of words (n-gram) with the ``item_ids`` that contain it."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    return (
        benchmark.select("item_id", _words(col("text").cast("string")).alias("words"))
        .where("size(words) > 0")
        .selectExpr(
            "*",
            f"explode(sequence(1, greatest(size(words) - {window - 1}, 1))) AS start",
        )
        .groupBy(expr(f"slice(words, start, {window}) AS window"))
        .agg(collect_set("item_id").alias("item_ids"))
    )


def _scan_for_matches(texts: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    """Scan all words once, returning a row per id and text hash (``variant``) with its ``copies``.

    A fixed-size prefix index maps each word to the lengths of the windows that may start with it.
    Candidate windows are joined by hash to the benchmark windows, which are broadcast if small, and
    each match is verified against the exact words. Only hits and each text's first word are kept.
    """
    windows = stage(_build_benchmark_windows(benchmark, window))
    bucket_template = f"pmod(hash({{}}), {_PREFIX_BUCKETS})"
    prefix_index = windows.selectExpr(
        f"{bucket_template.format('window[0]')} AS opening", "size(window) AS length"
    ).distinct()
    hashed_windows = broadcast_if_small(
        windows.selectExpr(
            "xxhash64(window) hash", "array_join(window, ' ') known", "item_ids"
        ),
        "octet_length(known) + 16 * size(item_ids)",
    )

    candidates = (
        texts.select(
            "doc_id", "key", xxhash64("text").alias("variant"), _words(col("text"))
        )
        .toDF("doc_id", "key", "variant", "words")
        .selectExpr("*", "posexplode_outer(words) AS (start, word)")
        .join(
            broadcast(prefix_index),
            expr(f"{bucket_template.format('word')} = opening"),
            "left",
        )
        .selectExpr(
            *("doc_id", "key", "variant", "size(words) AS n_words", "start", "length"),
            "if(start + length <= size(words), slice(words, start + 1, length), NULL) AS seen",
        )
    )
    is_match = "known = array_join(seen, ' ')"
    is_first_word = "coalesce(start, 0) = 0"
    join_key_sql = "xxhash64(seen)"
    if not hashed_windows.small:
        candidates = _apply_bloom_filter(candidates, hashed_windows.rows).where(
            f"{is_first_word} OR seen IS NOT NULL"
        )
        # Most first words have no candidate window; salt their join key to avoid shuffle skew.
        join_key_sql = f"if(seen IS NULL, xxhash64(key), {join_key_sql})"
    hit_sql = f"if({is_match}, struct(start, start + length AS end), NULL)"
    item_ids_sql = f"collect_set(item_ids) FILTER (WHERE {is_match})"
    return (
        candidates.join(hashed_windows.rows, expr(f"{join_key_sql} = hash"), "left")
        .where(f"{is_first_word} OR {is_match}")
        .groupBy("doc_id", "key", "variant", "n_words")
        .agg(
            expr(f"sort_array(collect_set({hit_sql})) AS hits"),
            expr(f"sort_array(array_distinct(flatten({item_ids_sql}))) AS item_ids"),
            expr(
                f"count_if({is_first_word}) DIV size(collect_set(if({is_first_word}, coalesce(length, 0), NULL)))"
            ).alias("copies"),
        )
    )


def _apply_bloom_filter(candidates: DataFrame, hashed_windows: DataFrame) -> DataFrame:
    """Null out candidate windows rejected by a fixed-size Bloom filter, before the shuffle."""

    def build_probe_sql(hash_sql: str) -> tuple[str, str]:
        bits = (
            f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
        return (
            f"shiftrightunsigned({hash_sql}, {64 - _BLOOM_WORD_BITS})",
            f"({' | '.join(bits)})",
        )

    word_index_sql, mask_sql = build_probe_sql("hash")
    bloom_filter = hashed_windows.groupBy(expr(f"{word_index_sql} AS word")).agg(
        expr(f"bit_or({mask_sql}) AS bits")
    )
    word_index_sql, mask_sql = build_probe_sql("xxhash64(seen)")
    joined = candidates.join(
        broadcast(bloom_filter), expr(f"{word_index_sql} = word"), "left"
    )
    filtered_window = expr(f"if(~bits & {mask_sql} = 0, seen, NULL)")
    return joined.withColumn("seen", filtered_window).drop("word", "bits")
