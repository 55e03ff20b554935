"""All hosts and paths in this file are synthetic test data."""

import math
import random
import re
from collections import defaultdict

import pytest

from tablegap.llm.jobs import URL_RULES
from tablegap.llm.urls import classify_urls
from tests.helpers import normalize_rows, create_df, parametrize_plans
from tests.llm.corpora import with_conflicting_columns


def run_judge_urls(spark, labelled_urls, **options):
    rows = [(page_id, url, label) for page_id, (url, label) in enumerate(labelled_urls)]
    pages_df = create_df(spark, rows, "page_id long, url string, unwanted boolean")
    return classify_urls(with_conflicting_columns(pages_df), **options)


def pages(pattern, count, unwanted):
    return [(pattern.format(i), unwanted) for i in range(count)]


@parametrize_plans("usual")
def test_longest_matching_rule_takes_precedence(spark):
    long_path = "/x" * 50_000
    cases = {
        "https://WWW.Example.com/en/A?q=/#f": (
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            "allow",
        ),
        "http://m.example.com/en/": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "http://net/es/a\nb": ("net", "/es/a\nb", "net/es/", "block"),
        "http://a.net:80/fr/": ("a.net:80", "/fr/", None, "allow"),
        "a?b=ftp://É.org/c://d#e": ("É.org", "/c://d", None, "allow"),
        f"http://long.org{long_path}": ("long.org", long_path, None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    result_df = run_judge_urls(spark, [(url, None) for url in cases], rules=URL_RULES)
    assert [row[1:5] for row in result_df.orderBy("page_id").collect()] == list(
        cases.values()
    )


@parametrize_plans("usual", "split")
def test_templates_are_generalised_merged_and_blocked_by_purity(spark):
    names = ["ann", "bob", "cy", "dee", "eve", "flo", "gus", "hal"]
    known_urls = [
        *pages("http://a.org/news/{}.html", 40, False),
        *pages("http://a.org/sport/{}.html", 40, False),
        *pages("http://a.org/tag/{}", 30, True),
        *pages("http://a.org/search/{}", 6, True),
        *pages("http://a.org/forum/{}", 18, True),
        *pages("http://a.org/forum/{}", 14, False),
        *pages("http://a.org/unseen/{}", 9, None),
        *pages("http://b.org/tag/{}", 20, False),
        *((f"http://c.org/user/{name}/login", True) for name in names),
        *((f"http://c.org/user/{name}/essay", False) for name in names),
        *pages("http://d.org/few/{}", 5, True),
        *pages("http://e.com/tag/{}", 30, True),
    ]
    cases = {
        "http://a.org/news/999.html": ("/{news..sport}/<n>.html", 2 / 84, "allow"),
        "http://a.org/search/999": ("/{search..tag}/<n>", 38 / 40, "block"),
        "http://a.org/forum/999": ("/forum/<n>", 20 / 36, "allow"),
        "http://a.org/unseen/999": ("/unseen/<n>", 0.5, "allow"),
        "http://b.org/tag/999": ("/tag/<n>", 2 / 24, "allow"),
        "http://c.org/user/zed/login": ("/user/*/login", 10 / 12, "block"),
        "http://c.org/user/zed/essay": ("/user/*/essay", 2 / 12, "allow"),
        "http://d.org/few/999": ("/few/<n>", 7 / 9, "allow"),
        "http://e.com/tag/999": ("/tag/<n>", 32 / 34, "allow"),
        **{
            f"http://f.org/{n}f3c2a9e-77b1-4c0d-9e55": ("/<id>", 0.5, "allow")
            for n in "abcde"
        },
    }
    result_df = run_judge_urls(
        spark, [(url, None) for url in cases] + known_urls, rules=URL_RULES
    )
    rows = (
        result_df.orderBy("page_id").select("template", "purity", "verdict").collect()
    )
    assert len(rows) == len(cases) + len(known_urls)
    assert [normalize_rows([row]) for row in rows[: len(cases)]] == [
        normalize_rows([row]) for row in cases.values()
    ]
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )


@parametrize_plans("usual")
def test_keeps_duplicates_handles_empty_input_and_rejects_invalid_rules(spark):
    pages_df = create_df(
        spark,
        [(None, "http://a.org/x", True)] * 6,
        "page_id long, url string, unwanted boolean",
    )
    assert (
        normalize_rows(classify_urls(pages_df))
        == [(None, "a.org", "/x", None, "block", "/x", 0.8)] * 6
    )
    assert run_judge_urls(spark, []).collect() == []
    with pytest.raises(ValueError, match="allow or block"):
        classify_urls(pages_df, {"org/": "maybe"})


def reference_template_tree(template, rows):
    """Recursively yield `(page_id, template, purity)` for each `(page_id, remaining segments, label)` under a node."""

    def count_labels(subset):
        return sum(label is True for _, _, label in subset), sum(
            label is not None for _, _, label in subset
        )

    unwanted, labelled = count_labels(leaves := [row for row in rows if not row[1]])
    yield from (
        (page_id, template, (unwanted + 2) / (labelled + 4)) for page_id, _, _ in leaves
    )
    branches = defaultdict(list)
    buckets = defaultdict(list)
    children = defaultdict(list)
    for page_id, segments, label in rows:
        if segments:
            branches[segments[0]].append((page_id, segments[1:], label))
    names = {
        segment: segment if len(branch_rows) >= 5 else "*"
        for segment, branch_rows in branches.items()
    }
    for segment, branch_rows in branches.items():
        unwanted, labelled = count_labels(branch_rows)
        if labelled >= 5:
            buckets[min(3 * unwanted // labelled, 2)].append(
                (segment, unwanted, labelled)
            )
    for bucket in buckets.values():
        total, mergeable = sum(labelled for _, _, labelled in bucket), []
        pooled_rate = sum(unwanted for _, unwanted, _ in bucket) / total
        for segment, unwanted, labelled in bucket:
            if abs(unwanted / labelled - pooled_rate) <= 2.58 * math.sqrt(
                pooled_rate * (1 - pooled_rate) * (1 / labelled - 1 / total)
            ):
                mergeable.append(segment)
        names |= {
            segment: f"{{{min(mergeable)}..{max(mergeable)}}}"
            for segment in mergeable
            if len(mergeable) > 1
        }
    for segment, branch_rows in branches.items():
        children[names[segment]] += branch_rows
    for name, branch_rows in children.items():
        yield from reference_template_tree(f"{template}/{name}", branch_rows)


@parametrize_plans("usual")
def test_template_tree_matches_recursive_reference_at_any_depth(spark):
    rng, rows = random.Random(1), []
    for page_id in range(1500):
        branches = rng.choices(
            "pqrstuvwxyz", [30, 30, 20, 10, 5, 2, 1, 1, 1, 1, 1], k=rng.randint(0, 3)
        )
        path = [
            segment
            for branch in branches
            for segment in [branch] + ["deep"] * 11 * (branch in "pq")
        ]
        label = rng.choice(
            [
                None,
                *[
                    rng.random()
                    < 0.02 + 0.3 * branches.count("p") + 0.9 * branches.count("s")
                ]
                * 4,
            ]
        )
        rows.append((page_id, path, label))
    result_df = run_judge_urls(
        spark, [("/".join(["http://a.org", *path]), label) for _, path, label in rows]
    )
    expected = normalize_rows(reference_template_tree("", rows))
    assert normalize_rows(result_df.select("page_id", "template", "purity")) == expected
    assert any(
        template.count("/", 0, template.rfind("{")) > 12
        for _, template, _ in expected
        if "{" in template
    )
