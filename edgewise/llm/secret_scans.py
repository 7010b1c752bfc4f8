"""Secret detection and redaction using an inverted trigram index, without Python UDFs."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from math import ceil

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    broadcast,
    col,
    concat,
    decode,
    encode,
    expr,
    length,
    lit,
    make_valid_utf8,
    pmod,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from edgewise.llm.documents import (
    BIT_MASK_SQL,
    BITMAP_BLOCK_SQL,
    KEY_SQL,
    BitmapFilter,
    keyed_texts,
    pack_source_rows,
    unpack_source_rows,
)
from edgewise.llm.spans import find_span_gaps, let, find_match_spans
from edgewise.llm.trigrams import TrigramQuery, can_match_empty, build_trigram_query
from edgewise.plans.frames import literal, union_all
from edgewise.plans.scratch import save_and_clean_up

_PIECE_BYTES = 1 << 16


@dataclass(frozen=True)
class SecretRule:
    """A secret detection rule. A match's capture ``group`` needs at least ``shortest`` characters.

    The regex must behave the same in Java and Python, and must not match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 0

    def __post_init__(self) -> None:
        if can_match_empty(self.pattern):
            raise ValueError(f"the pattern of {self.kind} matches the empty text")


GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        shortest=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# The published formats of widely used keys and tokens.
FORMAT_RULES = (
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{22,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]{1,64}:[^\s:/@]{3,128}@"),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s]++-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
)

RULES = GENERIC_RULES + FORMAT_RULES


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Return each row's ``doc_id`` and ``secrets`` (structs of ``kind``, ``start`` and ``end``).

    Each rule's regex is compiled to a Boolean trigram query. Intersecting the posting lists yields
    candidate documents, and the regex runs only on those. A rule with no required trigram scans
    every document. Text is never shuffled: candidates are broadcast as a fixed-size bitmap filter.
    A corpus that exceeds the filter's capacity is indexed and scanned in batches of files.

    Spans cover the full match, in code points with an exclusive end. Matches can overlap only if
    they come from different rules, and are sorted by start, then by rule order. Null and empty texts
    have no matches. Each row is verified against its own text, so duplicate rows, duplicate ids and
    null ids each get their own result.
    """

    def scan_batch(batch: DataFrame) -> DataFrame:
        return _with_secrets(keyed_texts(batch), rules).select("doc_id", "secrets")

    return _process_in_slices(docs, len(rules), scan_batch)


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Return all rows with each merged span from ``find_secrets`` replaced by ``placeholder``.

    Null texts and texts without secrets are unchanged. ``n_chars`` is updated for redacted texts.
    """

    def redact_text(wide: Column) -> Column:
        gaps = find_span_gaps(col("secrets"), length("text"))
        clean_segments = transform(
            gaps, lambda gap: _slice_code_points(wide, gap.start, gap.end)
        )
        return array_join(clean_segments, placeholder)

    # Use UTF-32, because slicing UTF-8 by code point would rescan from the start for every gap.
    redacted = let(encode(make_valid_utf8("text"), "UTF-32"), redact_text)

    def redact_batch(batch: DataFrame) -> DataFrame:
        return unpack_source_rows(
            _with_secrets(pack_source_rows(batch), rules),
            when(size("secrets") > 0, redacted),
        )

    return _process_in_slices(docs, len(rules), redact_batch)


def build_trigram_index(texts: DataFrame, trigrams: Collection[str]) -> DataFrame:
    """Build postings for the given lowercase trigrams, as ``bits`` per ``trigram`` and ``block``."""
    trigrams_sql = (
        f"CAST(array({', '.join(map(literal, sorted(trigrams)))}) AS array<string>)"
    )
    vocabulary = texts.sparkSession.range(0, 1, 1, 1).selectExpr(
        f"explode({trigrams_sql}) AS trigram"
    )
    return (
        texts.selectExpr("key", "binary(lower(text)) AS folded")
        .selectExpr(
            "*", f"explode(sequence(1, length(folded) + 1, {_PIECE_BYTES})) AS offset"
        )
        .selectExpr("key", f"substring(folded, offset, {_PIECE_BYTES + 2}) AS piece")
        .selectExpr(
            "*", "explode(sequence(1, greatest(length(piece) - 2, 1))) AS position"
        )
        .selectExpr("key", "string(substring(piece, position, 3)) AS trigram")
        .join(broadcast(vocabulary), "trigram", "left_semi")
        .groupBy("trigram", expr(f"{BITMAP_BLOCK_SQL} AS block"))
        .agg(expr(f"bit_or({BIT_MASK_SQL}) AS bits"))
    )


def candidates(index: DataFrame, queries: Mapping[str, TrigramQuery]) -> DataFrame:
    """Return each ``block`` that has candidates, with one bitmap column named after each query."""

    def postings_sql(trigram: str) -> str:
        return f"coalesce(postings[{literal(trigram)}], 0L)"

    return (
        index.groupBy("block")
        .agg(expr("map_from_entries(collect_list(struct(trigram, bits))) AS postings"))
        .selectExpr(
            "block",
            *(
                f"{query.render(postings_sql)} AS {name}"
                for name, query in queries.items()
            ),
        )
        .where(f"({' | '.join(queries)}) != 0")
    )


def _process_in_slices(
    docs: DataFrame, num_rules: int, process_batch: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Process documents in batches sized to the bitmap filter's capacity.

    Spark reads only the files in each batch. Sources that aren't file-based are split by id. Each
    result is materialized so that only one batch's filter has to be broadcast at a time.
    """
    num_batches = ceil(
        docs.count() / BitmapFilter.capacity(docs.sparkSession, num_rules)
    )
    if num_batches <= 1:
        return process_batch(docs)
    try:
        path_hash = xxhash64(docs.metadataColumn("_metadata")["file_path"])
        batches = [
            docs.where(pmod(path_hash, lit(num_batches)) == i)
            for i in range(num_batches)
        ]
    except AnalysisException:
        batches = [
            docs.where(f"pmod(xxhash64({KEY_SQL} div 64), {num_batches}) = {i}")
            for i in range(num_batches)
        ]
    return union_all(
        save_and_clean_up(partial(process_batch, batch)).rows for batch in batches
    )


def _with_secrets(texts: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    if not rules:
        raise ValueError("a scan needs at least one rule")
    rules_by_name = {f"rule_{i}": rule for i, rule in enumerate(rules)}
    matches = {
        name: _find_verified_matches(rule, i)
        for i, (name, rule) in enumerate(rules_by_name.items())
    }
    flagged, key = texts, col("key")
    if queries := {
        name: query
        for name, rule in rules_by_name.items()
        if (query := build_trigram_query(rule.pattern))
    }:
        index = build_trigram_index(
            texts, set().union(*(query.trigrams() for query in queries.values()))
        )
        bitmap_filter = BitmapFilter(candidates(index, queries))
        flagged = texts.join(bitmap_filter.rows, bitmap_filter.serves(key), "left")
        matches |= {
            name: when(bitmap_filter.passes(key, name), matches[name]).otherwise(
                array()
            )
            for name in queries
        }
    secrets = transform(
        sort_array(concat(*matches.values())),
        lambda s: struct(
            s.kind.alias("kind"), s.start.alias("start"), s.end.alias("end")
        ),
    )
    return flagged.select(*texts.columns, secrets.alias("secrets"))


def _find_verified_matches(rule: SecretRule, place: int) -> Column:
    spans = find_match_spans(col("text"), rule.pattern)
    if rule.shortest:
        groups = regexp_extract_all("text", lit(rule.pattern), rule.group)
        spans = array_compact(
            zip_with(
                spans, groups, lambda s, group: when(length(group) >= rule.shortest, s)
            )
        )
    rule_fields = lit(place).alias("place"), lit(rule.kind).alias("kind")
    return transform(
        spans,
        lambda s: struct(s.start.alias("start"), *rule_fields, s.end.alias("end")),
    )


def _slice_code_points(wide: Column, start: Column, end: Column) -> Column:
    # The decoder strips one leading byte order mark (BOM), so prepend one to preserve any in the text.
    with_bom = concat(
        lit(b"\0\0\xfe\xff"), substring(wide, 4 * start + 1, 4 * (end - start))
    )
    return decode(with_bom, "UTF-32")
