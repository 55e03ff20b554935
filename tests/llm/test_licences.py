"""Tests for licence detection. The documents containing the licences are synthetic."""

import random
import re
from itertools import pairwise

import pytest

from tablegap.llm.licence_templates import RIGHTS_RESERVED, TEMPLATES
from tablegap.llm.licences import scan_licences
from tests.helpers import normalize_rows, parametrize_plans
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    edge_case_documents,
    random_text,
)

MIT_TEXT, APACHE_HEADER = (
    next(text for name, text, _ in TEMPLATES if name == spdx_id)
    for spdx_id in ("MIT", "Apache-2.0")
)


def word_bigrams(text):
    return list(
        pairwise(re.findall(r"[^\W_]+", text.lower().replace("licenc", "licens")))
    )


def bigrams(text):
    return set(word_bigrams(text))


def rank(match):
    return match[1] == RIGHTS_RESERVED, *match


def window_matches(text, threshold):
    text_bigrams = word_bigrams(text)
    candidates = []
    best_matches = []
    for name, template, required in TEMPLATES:
        window_size = len(word_bigrams(template))
        template = bigrams(template)
        required = bigrams(required)
        for start in range(
            0
            if template.isdisjoint(text_bigrams)
            else max(len(text_bigrams) - window_size + 1, 1)
        ):
            window = set(text_bigrams[start : start + window_size])
            if (
                required <= window
                and (dice := 2 * len(window & template) / (len(window) + len(template)))
                >= threshold
            ):
                candidates.append((start, start + window_size, dice, name))
    for start, end, dice, name in sorted(candidates):
        if not best_matches or start >= best_matches[-1][0]:
            best_matches.append((end, (-dice, name)))
        elif rank((-dice, name)) < rank(best_matches[-1][1]):
            best_matches[-1] = end, (-dice, name)
    return [match for _, match in best_matches]


def brute_force_licence_match(text, threshold):
    """Return the best licence, its Dice coefficient and all matched licences, without pruning."""
    templates = [
        (name, bigrams(template), bigrams(required))
        for name, template, required in TEMPLATES
    ]
    matches = window_matches(text, threshold)
    segments = {
        segment
        for delimiter in (r"\n[^\w\n]*\n", r"\n", r"[.!?]\s")
        for segment in re.split(delimiter, text)
    }
    for passage in map(bigrams, {text, *segments}):
        candidates = [
            (name, template)
            for name, template, required in templates
            if required <= passage
        ]
        scored = [
            (-2 * len(passage & template) / (len(passage) + len(template)), name)
            for name, template in candidates
        ]
        matches += sorted(
            (match for match in scored if -match[0] >= threshold), key=rank
        )[:1]
    neg_dice, name = min(matches, key=rank, default=(0.0, None))
    return name, -neg_dice, sorted({name for _, name in matches})


@pytest.mark.parametrize("threshold", [0.4, 0.75, 1.0])
@parametrize_plans("usual")
def test_pruned_scan_matches_brute_force(spark, threshold):
    rng = random.Random(1)
    rows = edge_case_documents()
    for doc_id, (_, template, _) in enumerate(
        rng.choices(TEMPLATES, k=80) + list(TEMPLATES[:20]) * 2
    ):
        words = template.split()
        edited = apply_random_edits(
            rng,
            " ".join(words[rng.randint(0, len(words) // 3) :]),
            rng.randint(0, len(words) // 8),
        )
        separator = rng.choice(["\n", "\n\n", " "])
        rows.append(
            (
                doc_id,
                separator.join(
                    [
                        random_text(rng, rng.choice([0, 2, 90])),
                        edited,
                        random_text(rng, 1),
                    ]
                ),
                "a",
            )
        )
    expected = [
        (doc_id, *brute_force_licence_match(text or "", threshold))
        for doc_id, text, _ in rows
    ]
    assert 5 < sum(row[1] is not None for row in expected) < len(rows) - 15
    assert normalize_rows(
        scan_licences(documents(spark, rows), threshold=threshold)
    ) == normalize_rows(expected)


@parametrize_plans("usual")
def test_detects_licences_in_common_formats(spark):
    filler = random_text(random.Random(2), 400)
    commented_header = "\n".join(f" * {line}" for line in APACHE_HEADER.split("\n"))
    cases = {
        f"Copyright (c) 2020 Some Body\n\n{MIT_TEXT}": ["MIT"],
        f"/*\n * Copyright 2019 Some Body\n *\n{commented_header}\n */\n\n{filler}": [
            "Apache-2.0"
        ],
        f"{filler}\nLICENCED UNDER CC BY-NC 4.0\n{filler}\n# SPDX-License-Identifier: ISC": [
            "CC-BY-NC-4.0",
            "ISC",
        ],
        f"{filler}\nThis work is licensed under the GNU General Public License, version 2.": [
            "GPL-2.0"
        ],
        f"{filler}. Released under the\nBSD 3-Clause License. {filler}": [
            "BSD-3-Clause"
        ],
        "This work is licensed under the": [],
        f"You need a fishing license here. {filler}": [],
    }
    result_df = scan_licences(
        documents(spark, [(doc_id, text, "a") for doc_id, text in enumerate(cases)])
    )
    assert [(row.licences, row.dice) for row in result_df.collect()] == [
        (expected, bool(expected)) for expected in cases.values()
    ]


@parametrize_plans("usual")
def test_detects_notices_within_surrounding_text(spark):
    filler = random_text(random.Random(3), 300)
    cases = {
        "This project is licensed under the MIT License.": ("MIT", ["MIT"]),
        f"{filler} released under the MIT License or released under the ISC License {filler}": (
            "ISC",
            ["ISC", "MIT"],
        ),
        f"{filler}\nAll rights reserved.": (RIGHTS_RESERVED, [RIGHTS_RESERVED]),
        "Copyright 2020 Some Body. All rights reserved.": (
            RIGHTS_RESERVED,
            [RIGHTS_RESERVED],
        ),
        f"Copyright 2020 Some Body. All rights reserved.\n\n{MIT_TEXT}": (
            "MIT",
            [RIGHTS_RESERVED, "MIT"],
        ),
        "All rights of way are reserved for MIT staff with a license.": (None, []),
    }
    result_df = scan_licences(
        documents(spark, [(doc_id, text, "a") for doc_id, text in enumerate(cases)])
    )
    assert [(row.licence, row.licences) for row in result_df.collect()] == list(
        cases.values()
    )


@parametrize_plans("usual")
def test_detects_licence_on_same_line_as_copyright_notice(spark):
    full_texts = {
        name: text
        for name, text, _ in sorted(TEMPLATES, key=lambda template: len(template[1]))
    }
    cases = {
        name: " ".join(full_texts[name].split())
        for name in ("ISC", "MIT", "BSD-2-Clause", "BSD-3-Clause")
    }
    cases["CC-BY-NC-4.0"] = "Released under CC BY-NC 4.0"
    rows = [
        (doc_id, f"Copyright 2021 Some Body. {text}", "a")
        for doc_id, text in enumerate(cases.values())
    ]
    assert [
        row.licences for row in scan_licences(documents(spark, rows)).collect()
    ] == [[name] for name in cases]


@parametrize_plans("usual")
def test_scan_plan_has_no_python_udf_or_shuffle(spark):
    result_df = scan_licences(
        spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    )
    assert not re.search(
        "Python|Arrow|Exchange|Join|RDD",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )


@parametrize_plans("usual")
def test_handles_empty_input_and_empty_templates(spark):
    assert scan_licences(documents(spark, [])).collect() == []
    assert normalize_rows(
        scan_licences(documents(spark, [(1, MIT_TEXT, "a")]), templates=[])
    ) == [(1, None, 0.0, [])]
