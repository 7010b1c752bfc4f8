"""License detection using the Dice coefficient of word bigrams, without Python UDFs."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from itertools import starmap

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    arrays_overlap,
    col,
    explode,
    expr,
    flatten,
    from_json,
    greatest,
    inline,
    lit,
    lower,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from edgewise.llm.documents import keyed_texts
from edgewise.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    LicenseTemplate,
    build_standard_templates,
)
from edgewise.llm.spans import let
from edgewise.plans.broadcast import broadcast_if_small

# Spelling variants found in license texts, mapped to their normalized form.
_SPELLINGS = {"licence": "license", "https": "http", "&": " and "}
# English stop words, which are uninformative regardless of their length.
_COMMON_WORDS = (
    "a an and any are as at be by for from in into is it not of on or other that the this to under "
    "was with without"
).split()
_SLACK = 1e-9
_MOST_BUCKETS = 256
# Long templates share bigrams with any text by chance, so a match must start with several in a row.
_LONG_TEMPLATE, _OPENING_BIGRAMS = 32, 3


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    threshold: float = 0.8,
) -> DataFrame:
    """Return each row's ``doc_id``, primary ``license``, its best ``dice``, and all ``licenses``.

    Every contiguous word sequence is compared with the templates as a set of lowercase word bigrams.
    It matches if the Dice coefficient is at least ``threshold`` and it contains every phrase the
    template ``requires``. A match for a long template must also start with four of its words.
    Matches that mostly overlap higher-scoring matches are discarded.

    The primary license is the one with the most bigrams in a match, with ties broken by higher score
    and then by name. A plain "all rights reserved" notice ranks below any license.

    Unmatched texts, including null, empty and one-word texts, get a null license, a null score and
    an empty list. Duplicate rows, duplicate ids and null ids each get the result for their own
    text.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    templates = (
        build_standard_templates()
        if templates is None
        else list(starmap(LicenseTemplate, templates))
    )
    template_index = _build_template_index(docs.sparkSession, templates, threshold)
    template_index = broadcast_if_small(
        template_index, "48 * size(template) + 8 * size(anchors)"
    ).rows
    # Safe to collect: these words come from the templates, which are already on the driver.
    anchor_words, anchors = template_index.selectExpr(
        "collect_set(word)", "collect_set(anchor)"
    ).first()

    def bigrams_if_candidate(doc_words: Column) -> Column:
        has_anchor_word = arrays_overlap(
            doc_words, _array_literal(anchor_words, "array<string>")
        )
        return when(has_anchor_word, array(_bigrams(doc_words)))

    texts = keyed_texts(docs).withColumn("variant", xxhash64("text"))
    matched_anchors = array_intersect("pairs", _array_literal(anchors, "array<long>"))
    candidates = (
        texts.select(
            "key",
            "variant",
            explode(let(_words("text"), bigrams_if_candidate)).alias("pairs"),
        )
        .select("*", _evaluate_once(matched_anchors, "held"))
        .withColumn("anchor", explode("held"))
        .join(template_index, "anchor")
        .where("anchor = array_min(array_intersect(held, anchors))")
        .where("size(array_intersect(pairs, required)) = size(required)")
        .where("size(array_intersect(pairs, template)) >= smallest")
    )
    matches = _best_readings(_find_matching_passages(candidates, threshold))
    return texts.join(matches, ["key", "variant"], "left").selectExpr(
        "doc_id", "license", "dice", "coalesce(licenses, array()) AS licenses"
    )


def _build_template_index(
    spark: SparkSession, templates: Sequence[LicenseTemplate], threshold: float
) -> DataFrame:
    """Build an index with one row per ``template`` and ``anchor``, including match size bounds.

    Sets of sizes a and b overlap by at most min(a, b), so a Dice coefficient of t requires a / b to
    lie between t / (2 - t) and its inverse. The ``smallest`` size is also the minimum overlap.

    Every match contains an anchor. The anchors are one ``required`` bigram if there is any, otherwise
    more bigrams than a match can omit (prefix filtering). Bigrams with the longest ``word`` are
    preferred because long words are the rarest.
    """

    def rarity(word: Column) -> Column:
        return when(word.isin(_COMMON_WORDS), 0).otherwise(F.length(word))

    def build_anchor_struct(first: Column, second: Column) -> Column:
        rarer_word = when(rarity(first) >= rarity(second), first).otherwise(second)
        anchor = xxhash64(first, second)
        return struct(
            (-rarity(rarer_word)).alias("rank"),
            rarer_word.alias("word"),
            anchor.alias("anchor"),
        )

    def rank_bigrams(texts: Column) -> Column:
        bigrams = transform(
            transform(texts, _words), lambda words: _bigrams(words, build_anchor_struct)
        )
        return sort_array(array_distinct(flatten(bigrams)))

    schema = "array<struct<license: string, text: string, requires: array<string>>>"
    template_rows = inline(
        _array_literal(
            [template._asdict() for template in templates if template.text], schema
        )
    )
    min_size_ratio = threshold / (2 - threshold)
    num_buckets = f"least(size(own), {_MOST_BUCKETS})"
    bucket = f"filter(own.anchor, bigram -> pmod(bigram, {num_buckets}) = n)"
    return (
        spark.range(0, 1, 1, 1)
        .select(template_rows)
        .select(
            "license", "requires", _evaluate_once(rank_bigrams(array("text")), "own")
        )
        .select("*", _evaluate_once(rank_bigrams(col("requires")), "needed"))
        .where("size(own) > 0")
        .selectExpr(
            "license",
            "own.anchor AS template",
            "needed.anchor AS required",
            f"transform(sequence(0, {num_buckets} - 1), n -> {bucket}) AS buckets",
            f"int(ceil(size(own) * {min_size_ratio}D - {_SLACK})) AS smallest",
            f"int(floor(size(own) / {min_size_ratio}D + {_SLACK})) AS largest",
            "slice(own, 1, size(own) - smallest + 1) AS too_many",
            "if(size(needed) > 0, slice(needed, 1, 1), too_many) AS chosen",
        )
        .selectExpr(
            "* EXCEPT (too_many, chosen)", "chosen.anchor AS anchors", "inline(chosen)"
        )
    )


def _find_matching_passages(candidates: DataFrame, threshold: float) -> DataFrame:
    """Find the best ``end`` for each candidate ``start``, keeping passages that meet the threshold.

    Adding a template bigram never lowers the score, so an optimal passage starts at the beginning of
    a run of such ``hits``. A verbatim copy has only one run. Starts are pruned if too many other
    bigrams occur before enough hits are reached, which introduces no false negatives.
    """

    def window_sql(length: str) -> str:
        # Index by position, because slicing inside a lambda would first copy the whole array.
        positions = f"sequence(start, least(start + {length} - 1, size(pairs)))"
        return f"transform({positions}, place -> pairs[place - 1])"

    def distinct_count_sql(length: str) -> str:
        return f"size(array_distinct({window_sql(length)}))"

    is_hit = (
        "array_contains(buckets[int(pmod(pairs[n - 1], size(buckets)))], pairs[n - 1])"
    )
    hits = f"filter(sequence(1, size(pairs)), n -> {is_hit})"
    lookahead = f"if(size(template) < {_LONG_TEMPLATE}, 0, {_OPENING_BIGRAMS - 1})"
    min_span = "hits[n + smallest - 1] - start + 1"
    starts = f"""filter(hits, (start, n) ->
        NOT get(hits, n - 1) <=> start - 1 AND n + smallest <= size(hits)
        AND get(hits, n + {lookahead}) <=> start + {lookahead}
        AND ({min_span} <= largest OR {distinct_count_sql(f"least({min_span}, 2 * largest)")} <= largest)
    )"""
    # Only repetitive text needs a large window to reach a match's maximum distinct bigram count.
    window_cases = (
        f"WHEN start + {length} > size(pairs) OR {distinct_count_sql(length)} >= largest THEN {length}"
        for length in ("2 * largest", "16 * largest")
    )
    # Both arrays are ordered by first occurrence, so a bigram's position is a running distinct count.
    last_required = (
        "array_max(transform(required, bigram -> int(array_position(shared, bigram))))"
    )
    dice = "2 * n / (array_position(seen, shared[n - 1]) + size(template))"
    overlap_counts = f"sequence(greatest(smallest, {last_required}), size(shared))"
    can_match = "size(shared) >= smallest AND size(array_except(required, shared)) = 0"
    best = f"array_min(transform({overlap_counts}, n -> struct(-{dice} AS distance, n AS matched)))"
    end = "start + int(array_position(stretch, shared[best.matched - 1]))"
    passage = _with_sql_bindings(
        f"named_struct('start', start, 'end', {end}, 'best', best)",
        stretch=window_sql(f"CASE {' '.join(window_cases)} ELSE size(pairs) END"),
        seen="slice(array_distinct(stretch), 1, largest)",
        shared="array_intersect(seen, template)",
        best=f"if({can_match}, {best}, NULL)",
    )
    passages = _with_sql_bindings(f"transform({starts}, start -> {passage})", hits=hits)
    return (
        candidates.selectExpr("key", "variant", "license", f"inline({passages})")
        .select("key", "variant", "license", "best.*", "start", "end")
        .where(f"-distance >= {threshold - _SLACK}")
    )


def _best_readings(passages: DataFrame) -> DataFrame:
    """Aggregate licenses per text, discarding passages that mostly overlap higher-scoring ones."""
    # Break score ties in favour of the longer passage.
    sort_key = (
        "struct(distance, start - end AS shortness, start, end, license, matched)"
    )
    selected_passages = """aggregate(ranked, slice(ranked, 1, 0), (kept, p) -> if(
        2 * aggregate(
            kept, 0, (n, k) -> n + greatest(least(k.end, p.end) - greatest(k.start, p.start), 0)
        ) > p.end - p.start,
        kept,
        concat(kept, array(p))
    ))"""
    priority = f"struct(p.license = '{ALL_RIGHTS_RESERVED}', -p.matched, p.distance, p.license AS license)"
    return (
        passages.groupBy("key", "variant")
        .agg(expr(f"sort_array(collect_set({sort_key})) AS ranked"))
        .select("key", "variant", _evaluate_once(expr(selected_passages), "kept"))
        .selectExpr(
            "*", f"array_min(transform(kept, p -> {priority})).license AS license"
        )
        .selectExpr(
            "* EXCEPT (kept)",
            "-filter(kept, p -> p.license = license)[0].distance AS dice",
            "sort_array(array_distinct(kept.license)) AS licenses",
        )
    )


def _with_sql_bindings(body: str, **bindings: str) -> str:
    """Wrap SQL in named bindings that are evaluated once and may reference earlier bindings."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def _array_literal(value: object, sql_type: str) -> Column:
    """Encode a list of any length as a single literal."""
    return from_json(lit(json.dumps(value)), sql_type)


def _evaluate_once(value: Column, name: str) -> Column:
    """Wrap an expression in a generator so Spark doesn't re-evaluate it for each predicate."""
    return explode(array(value)).alias(name)


def _words(text: Column | str) -> Column:
    text = lower(text)
    for variant, canonical in _SPELLINGS.items():
        text = replace(text, lit(variant), lit(canonical))
    return regexp_extract_all(text, lit(r"[\p{L}\p{N}]+"), 0)


def _bigrams(
    words: Column, combine: Callable[[Column, Column], Column] = xxhash64
) -> Column:
    """Return all word bigrams in order, as 64-bit hashes by default."""
    num_bigrams = greatest(size(words) - 1, lit(0))
    first_words = F.slice(words, 1, num_bigrams)
    second_words = F.slice(words, 2, num_bigrams)
    return zip_with(
        first_words, second_words, lambda first, second: combine(first, second)
    )
