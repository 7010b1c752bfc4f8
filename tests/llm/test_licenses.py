import random
import re
from itertools import combinations, pairwise, product

import pytest

from edgewise.llm import licenses
from edgewise.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    load_full_text_templates,
    build_standard_templates,
)
from edgewise.llm.licenses import scan_licenses
from tests.helpers import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, assert_native_plan, documents, prose


def word_bigrams(text):
    return list(pairwise(re.findall(r"[^\W_]+", text.lower())))


def find_matching_passages(text, templates, threshold):
    """Yield each template's best match from every position where a run of its bigrams starts."""
    bigrams = word_bigrams(text)
    for (name, template_text, required_phrases), start in product(
        templates, range(len(bigrams))
    ):
        template = set(word_bigrams(template_text))
        candidates = []
        required = {
            bigram for phrase in required_phrases for bigram in word_bigrams(phrase)
        }
        if bigrams[start] in template and not (
            start and bigrams[start - 1] in template
        ):
            for end in range(start + 1, len(bigrams) + 1):
                window = set(bigrams[start:end])
                dice_score = 2 * len(window & template) / (len(window) + len(template))
                if required <= window and dice_score >= threshold:
                    candidates.append((-dice_score, end, len(window & template)))
        if candidates:
            neg_score, end, match_count = min(candidates)
            yield neg_score, start - end, start, end, name, match_count


def brute_force_license_match(text, templates, threshold):
    covered_positions, matches = [], []
    for neg_score, _, start, end, name, match_count in sorted(
        find_matching_passages(text, templates, threshold)
    ):
        if 2 * sum(start <= pos < end for pos in covered_positions) <= end - start:
            covered_positions += range(start, end)
            matches.append((-match_count, neg_score, name))
    if not matches:
        return None, None, []
    primary = min(matches)[2]
    return (
        primary,
        -min(s for _, s, name in matches if name == primary),
        sorted({m[2] for m in matches}),
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_pruned_scan_matches_brute_force(spark, threshold):
    rng = random.Random(0)
    texts = [prose(n % 10, 3 + 2 * (n % 10)) for n in range(12)]
    templates = [
        (f"L{n % 9}", text, (" ".join(text.split()[-3:]),) * (n % 2))
        for n, text in enumerate(texts)
    ]

    def generate_mutated_text():
        words = rng.choice(templates)[1].split()
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(3)] = ["Other"] * rng.randrange(2)
        return " ".join(words) + rng.choice([" ", "\n", ". ", "\n\n"])

    rows = [
        (n, "".join(generate_mutated_text() for _ in range(rng.randint(1, 3))))
        for n in range(200)
    ]
    expected = [
        (n, *brute_force_license_match(text, templates, threshold)) for n, text in rows
    ]
    assert_same_rows(
        scan_licenses(documents(spark, rows), templates, threshold), expected
    )


@pytest.mark.usefixtures("either_join")
def test_identifies_standard_templates_embedded_in_text(spark):
    templates = dict(enumerate(build_standard_templates(), 100))
    rows = [
        (n, f"{prose(n, 30)}\n\n# {template_text.upper()}\n\n{prose(-n, 9)}")
        for n, (_, template_text, _) in templates.items()
    ]
    rows += [
        (None, "Made up. Released under the MIT licence. All rights reserved."),
        (50, "MIT"),
    ]
    expected = [(n, name, 1.0) for n, (name, *_) in templates.items()]
    expected += [(doc_id, None, None) for doc_id, _ in [*EDGE_CASE_ROWS, rows[-1]]]
    result = scan_licenses(documents(spark, rows + EDGE_CASE_ROWS))
    assert_native_plan(result)
    result = result.collect()
    assert_same_rows([row[:3] for row in result], [*expected, (None, "MIT", 1.0)])
    assert ["All-Rights-Reserved", "MIT"] in [
        row.licenses for row in result if row.doc_id is None
    ]


def test_dice_score_is_maximum_over_all_windows(spark):
    rng = random.Random(1)
    template_text = "one two three four two three five six seven eight"
    template = set(word_bigrams(template_text))

    def generate_mutated_text():
        words = template_text.split() * rng.randint(1, 2)
        for _ in range(rng.randrange(5)):
            pos = rng.randrange(len(words))
            filler = rng.choice([*words, "other"])
            words[pos : pos + rng.randrange(3)] = [filler] * rng.choice([0, 1, 30])
        return " ".join([prose(1, 9), *words, prose(2, 9)])

    def compute_best_score(text):
        bigrams = word_bigrams(text)
        windows = (
            set(bigrams[start:end])
            for start, end in combinations(range(len(bigrams) + 1), 2)
        )
        score = max(
            2 * len(window & template) / (len(window) + len(template))
            for window in windows
        )
        return score if score >= 0.8 else None

    rows = [(n, generate_mutated_text()) for n in range(150)]
    result_df = scan_licenses(documents(spark, rows), [("L", template_text)]).select(
        "doc_id", "dice"
    )
    assert_same_rows(result_df, [(n, compute_best_score(text)) for n, text in rows])


def get_longest_template_text(name):
    return max(
        (t.text for t in build_standard_templates() if t.license == name), key=len
    )


def test_detects_headers_in_long_files_and_inline_notices(spark):
    # The files and sentences are synthetic test data.
    def make_source_file(name, separator="\n\n"):
        header = get_longest_template_text(name).replace(
            "THIS SOFTWARE IS", f"{separator}THIS SOFTWARE IS"
        )
        return f"{prose(1, 200)}\n\n{header}\n\n{prose(2, 3000)}"

    def make_sentence(notice):
        return (
            f"As we told you last year, {notice} and may be shared by whoever likes it."
        )

    cases = [
        (make_source_file("BSD-2-Clause"), ["BSD-2-Clause"]),
        (make_source_file("BSD-3-Clause"), ["BSD-3-Clause"]),
        (
            make_source_file("BSD-3-Clause", "\n\nAll rights reserved.\n\n"),
            ["All-Rights-Reserved", "BSD-3-Clause"],
        ),
        (make_sentence("the tool is released under the MIT License"), ["MIT"]),
        (
            make_sentence(
                "it is licensed under the GNU General Public License, version 3"
            ),
            ["GPL-3.0"],
        ),
        (
            make_sentence("licensed under the GPLv2 released under the ISC License"),
            ["GPL-2.0", "ISC"],
        ),
        (make_sentence("the report was released under the old rules"), []),
        (make_sentence("this work is licensed under the Nobody License"), []),
    ]
    result_df = scan_licenses(
        documents(spark, [(n, text) for n, (text, _) in enumerate(cases)])
    )
    # Inserting "All rights reserved." replaces one bigram with four.
    dice_scores = {2: 2 * 191 / (195 + 192)}
    expected = [
        (n, names[-1], dice_scores.get(n, 1.0), names) if names else (n, None, None, [])
        for n, (_, names) in enumerate(cases)
    ]
    assert_same_rows(result_df, expected)


def test_returns_correct_license_or_null(spark):
    # The copyright holders are fictitious.
    bsd = get_longest_template_text("BSD-3-Clause").replace(
        "THE COPYRIGHT HOLDER", "THE REGENT"
    )
    old_apache = get_longest_template_text("Apache-2.0").replace("2.0", "1.0")
    cases = {
        f"Copyright (c) The Regents.\nAll rights reserved.\n{bsd}": "BSD-3-Clause",
        "All rights reserved.\nLicensed under the MIT License.": "MIT",
        "Copyright 2020 Nobody. All rights reserved.": ALL_RIGHTS_RESERVED,
        "This work is licensed under the EUPL.": None,
        "This work is licensed under the WTFPL.": "WTFPL",
        "This work is licensed under the Unlicense.": "Unlicense",
        "Licensed under the Apache License, Version 1.1": "Apache-1.1",
        old_apache: None,
        "Licensed under the Mozilla Public License, Version 1.1": "MPL-1.1",
        "This work is licensed under CC BY 3.0": "CC-BY-3.0",
        "Licensed under a Creative Commons Attribution 2.5 International License": None,
        get_longest_template_text("GPL-2.0").replace("version 2", "version 1"): None,
        f"Creative Commons Legal Code\n\nCC0 1.0 Universal\n\n{prose(1, 900)}": "CC0-1.0",
    }
    result_df = scan_licenses(documents(spark, list(enumerate(cases)))).select(
        "doc_id", "license"
    )
    assert_same_rows(result_df, enumerate(cases.values()))


def test_candidate_passages_are_bounded_for_large_notices_file(spark, monkeypatch):
    passage_dfs = []
    original = licenses._best_readings
    monkeypatch.setattr(
        licenses, "_best_readings", lambda df: passage_dfs.append(df) or original(df)
    )
    names = ["MIT", "BSD-3-Clause", "Apache-2.0", "ISC", "GPL-3.0"]
    text = "\n\n".join(
        f"{prose(n, 8)}\n{get_longest_template_text(names[n % 5])}" for n in range(300)
    )
    result_df = scan_licenses(documents(spark, [(1, text)]))
    assert_same_rows(result_df, [(1, "BSD-3-Clause", 1.0, sorted(names))])
    assert passage_dfs[0].count() <= 5 * 300


def test_loads_full_text_templates_from_directory(spark, tmp_path):
    for version in (1, 2):
        (tmp_path / f"Made-Up-{version}.0.txt").write_text(
            prose(0, 900) + prose(version, 100)
        )
    mutated_text = (
        f"{prose(7, 50)} {prose(0, 900)} {prose(8, 20)} {prose(2, 100)} {prose(9, 50)}"
    )
    result_df = scan_licenses(
        documents(spark, [(1, mutated_text)]), load_full_text_templates(tmp_path)
    )
    assert result_df.first().licenses == ["Made-Up-2.0"]
