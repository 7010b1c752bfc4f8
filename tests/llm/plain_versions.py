"""Naive reference implementations that give the expected output of the corpus operators."""

import os
import re
from collections import Counter
from hashlib import sha256
from itertools import combinations, pairwise, product

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

BYTE_MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECE_MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
BYTE_TOKENIZER = Tokenizer.from_file(BYTE_MODEL)
PIECE_TOKENIZER = SentencePieceProcessor(model_file=PIECE_MODEL)

# Secret type -> (regex, capture group to check, minimum length of that group).
GENERIC_SECRETS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def digest(parts, separator=","):
    return sha256(separator.join(map(str, parts)).encode()).hexdigest()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def token_ids(text):
    return BYTE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


def secrets(text, rules=GENERIC_SECRETS):
    findings = [
        (secret_type, *match.span())
        for secret_type, (pattern, group, min_length) in rules.items()
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda secret: secret[1])


def remove_duplicate_spans(docs, window):
    """Yield (id, word count, removed word count, deduplicated text) for docs in corpus order."""
    seen = set()
    for doc_id, text in docs:
        words, removed = split_words(text), set()
        for start in range(len(words) - window + 1):
            ngram = " ".join(words[start : start + window])
            if ngram in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        deduplicated = " ".join(
            word for index, word in enumerate(words) if index not in removed
        )
        yield doc_id, len(words), len(removed), deduplicated


def contamination(docs, items, window=10):
    """Yield (id, word count, contaminated word count, sorted matching item ids) per document."""

    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    items_by_ngram = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - window + 1, 1) if words else 0):
            items_by_ngram.setdefault(words[start : start + window], set()).add(item_id)
    for doc_id, text in docs:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for length in set(map(len, items_by_ngram)):
            for start in range(len(words) - length + 1):
                if (ngram := words[start : start + length]) in items_by_ngram:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= items_by_ngram[ngram]
        yield doc_id, len(words), len(hit_positions), sorted(matched_ids - {None})


def simhash(text, width=3):
    words = split_words(ascii_lower(text))
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + width]).encode(), 42) for i in starts
    ]
    bits = np.array(hashes, np.uint64)[:, None] >> np.arange(
        64, dtype=np.uint64
    ) & np.uint64(1)
    return sum(
        1 << bit
        for bit, votes in enumerate(bits.sum(axis=0))
        if votes > len(hashes) / 2
    )


def components(ids, edges):
    groups = {node: {node} for node in ids}
    for left, right in edges:
        if groups[left] is not groups[right]:
            groups[left] |= groups[right]
            groups |= dict.fromkeys(groups[right], groups[left])
    return {node: min(group) for node, group in groups.items()}


def hamming_components(hashes, max_distance):
    pairs = combinations(hashes, 2)
    edges = [
        (a, b) for a, b in pairs if (hashes[a] ^ hashes[b]).bit_count() <= max_distance
    ]
    return components(hashes, edges)


def cosine_links(rows, threshold):
    """Return (id, link count, component id) for each (id, vector, label) row."""
    ids, vectors, labels = (np.array(values) for values in zip(*rows))
    vectors = vectors.astype(np.float32).astype(np.float64)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    comparable = (labels[:, None] == labels) & (ids[:, None] != ids)
    adjacency = comparable & (vectors @ vectors.T >= threshold)
    component_ids = components(ids.tolist(), ids[np.argwhere(adjacency)].tolist())
    return [
        (i, n, component_ids[i])
        for i, n in zip(ids.tolist(), adjacency.sum(axis=1).tolist())
    ]


def enumerate_repairs(turns):
    """Yield (cost, audit, lines) for each valid repair of the (role, text, fault) rows."""

    def search(remaining, cost, audit, lines):
        role_codes = "".join(line[0] for line in lines)
        if (
            not re.fullmatch("s?(ua)*u?", role_codes)
            or audit.count("I") > len(turns) + 2
        ):
            return
        if not remaining and re.fullmatch("(s?(ua)+)?", role_codes):
            yield cost, audit, lines
        for new_role in ("user", "assistant"):
            yield from search(
                remaining, cost + 3, audit + "I", [*lines, f"{new_role}:"]
            )
        if remaining:
            (role, text, fault), penalty = remaining[0], 3 * (
                remaining[0][2] == "truncated"
            )
            yield from search(remaining[1:], cost + 4, audit + "D", lines)
            options = [("K", 0, role), ("R", 3, "user"), ("R", 3, "assistant")]
            for op, op_cost, new_role in options * (fault in (None, "truncated")):
                line = f"{new_role}:{text}"
                yield from search(
                    remaining[1:], cost + op_cost + penalty, audit + op, [*lines, line]
                )

    return search(turns, 0, "", [])


def find_cheapest_repair(turns):
    """Return the minimum of ``enumerate_repairs``, using dynamic programming over all states."""
    transitions = {"": "su", "s": "u", "u": "a", "a": "u"}
    best = {}
    for index in reversed(range(len(turns) + 1)):
        next_best, options = best, {state: [] for state in transitions}
        if index == len(turns):
            options[""].append((0, "", []))
            options["a"].append((0, "", []))
        for state in transitions if next_best else ():
            (role, text, fault), (cost, audit, lines) = turns[index], next_best[state]
            options[state].append((cost + 4, "D" + audit, lines))
            for op, op_cost, new_role in [
                ("K", 0, role),
                ("R", 3, "user"),
                ("R", 3, "assistant"),
            ]:
                if (
                    fault in (None, "truncated")
                    and new_role
                    and new_role[0] in transitions[state]
                ):
                    cost, audit, lines = next_best[new_role[0]]
                    cost += op_cost + 3 * (fault == "truncated")
                    options[state].append(
                        (cost, op + audit, [f"{new_role}:{text}", *lines])
                    )
        for _, state, new_role in product(range(3), transitions, ("user", "assistant")):
            if new_role[0] in transitions[state] and options[new_role[0]]:
                cost, audit, lines = min(options[new_role[0]])
                options[state].append((cost + 3, "I" + audit, [f"{new_role}:", *lines]))
        best = {state: min(candidates) for state, candidates in options.items()}
    return best[""]


def annotate_faults(turns):
    """Append the detected fault, or None, to each (role, text) row."""
    annotated = []
    for index, (role, text) in enumerate(turns):
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        faults = {
            "blank": not non_whitespace,
            "duplicate": (role, text) in turns[:index],
            "truncated": non_whitespace and non_whitespace[-1] not in ".!?",
        }
        annotated.append(
            (role, text, next((name for name in faults if faults[name]), None))
        )
    return annotated


def build_repair_reports(rows):
    """Yield one repair report per conversation from (id, turn, role, text) rows."""
    conversations = {}
    for conv_id, turn, role, text in rows:
        sort_key = (turn is not None, turn or 0, role or "", text or "")
        conversations.setdefault(conv_id, []).append(sort_key)
    for conv_id, turns in conversations.items():
        turn_numbers = {turn for has_number, turn, _, _ in turns if has_number}
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        annotated = annotate_faults([turn[2:] for turn in sorted(turns)])
        faults = [fault for _, _, fault in annotated]
        role_pairs = [a[0][:1] + b[0][:1] for a, b in pairwise(annotated)]
        illegal_transitions = sum(pair not in ("su", "ua", "au") for pair in role_pairs)
        cost, audit, lines = find_cheapest_repair(annotated)
        counts = map(faults.count, ("blank", "duplicate", "truncated"))
        yield conv_id, gaps, *counts, illegal_transitions, cost, audit, digest(
            ["\n".join(lines)]
        )


def extract_latin_words(text):
    words = re.findall("[A-Za-zÀ-ÿ]+", text or "")
    return [re.sub("[A-Z]", lambda match: match[0].lower(), word) for word in words]


def is_one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    shorter, longer = sorted((a, b), key=len)
    prefix_len = len(os.path.commonprefix([a, b]))
    return longer[:prefix_len] + longer[prefix_len + 1 :] == shorter


def spelling_groups(words, min_length=6, min_count=5, min_ratio=5):
    counts = {
        w: n
        for w, n in Counter(words).items()
        if len(w) >= min_length and n >= min_count
    }
    by_prefix = {}
    by_suffix = {}
    corrections = {}
    rows = []
    # Block on prefix and suffix, since one edit can't change both. This only speeds up the tests.
    key_len = (min(map(len, counts), default=0)) // 2
    for word in counts:
        by_prefix.setdefault(word[:key_len], set()).add(word)
        by_suffix.setdefault(word[len(word) - key_len :], set()).add(word)
    for word, n in counts.items():
        candidates = by_prefix[word[:key_len]] | by_suffix[word[len(word) - key_len :]]
        matches = sorted(
            (-counts[w], w) for w in candidates if is_one_edit_apart(word, w)
        )
        corrections[word] = (
            matches[0][1] if matches and -matches[0][0] >= min_ratio * n else None
        )
        rows.append((word, n, len(matches)))
    for word, n, n_matches in rows:
        root = word
        while corrections[root]:
            root = corrections[root]
        yield word, corrections[word], root, n, n_matches, counts.get(corrections[word])


def top_k_inner_products(vectors, query_ids, k):
    """Yield (query id, rank, vector id, score) by brute-force search over a dict of vectors."""
    for query_id in query_ids:
        scored = [
            (
                -float(
                    np.cumsum(np.multiply(vectors[query_id], vector, dtype=float))[-1]
                ),
                vec_id,
            )
            for vec_id, vector in vectors.items()
            if vec_id != query_id and len(vector) == len(vectors[query_id])
        ]
        for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], 1):
            yield query_id, rank, vec_id, -neg_score
