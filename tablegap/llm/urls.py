"""Judging URLs by rules, and by path templates that are learned per host. Built-in functions only.

The template tree grows a level at a time. Numbers and long hexadecimal ids become `<n>` and `<id>` at once. Among the
branches of a node, rare ones become `*`, and those whose labels cannot be told apart merge into `{first..last}`, so
that their subtrees pool their evidence. The leaves are the templates.
"""

import string
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablegap.plans.joins import join_on
from tablegap.plans.staging import LoopState, stage

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_HEXADECIMAL_ID = r"(?<![0-9A-Za-z-])(?=[0-9-]*+[A-Fa-f])(?=[A-Fa-f-]*+[0-9])[0-9A-Fa-f-]{16,}+(?![0-9A-Za-z])"
_COUNTS = ("urls", "labelled", "unwanted")


class TemplateSettings(NamedTuple):
    """How the tree generalises and judges.

    A branch is rare below `min_urls` URLs. Siblings with `min_labelled` labels whose shares of unwanted pages lie in
    the same third form a side, and those within `max_deviation` standard errors of their side merge. A template is
    rejected if its purity, (unwanted + `smoothing`) / (labelled + 2 * `smoothing`), reaches `min_purity`.
    """

    min_urls: int = 5
    min_labelled: int = 5
    max_deviation: float = 2.58
    smoothing: float = 2.0
    min_purity: float = 0.8


def url_host(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?` or `#`, with A-Z in lower case; "" without `://` or for null."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to `?` or `#`."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 2)


def match_longest_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The `rule` and `verdict` of the longest rule that fits, or null. Of equally long ones the first given wins.

    A rule like `example.com/en/` fits that host and its subdomains, if the path starts with the rule's.
    """
    cases = [F.lit(None).cast("struct<rule: string, verdict: string>")]
    for rule, verdict in sorted(rules.items(), key=lambda item: -len(item[0])):
        if verdict not in ("allow", "block"):
            raise ValueError(f"The verdict of {rule!r} must be allow or block.")
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(
            slash + rest
        )
        cases.append(
            F.when(
                fits,
                F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")),
            )
        )
    return F.coalesce(*cases)


def _normalize_path(path: Column) -> Column:
    return F.regexp_replace(
        F.regexp_replace(path, _HEXADECIMAL_ID, "<id>"), "[0-9]+", "<n>"
    )


def _sum_counts(prefix: str = "") -> list[Column]:
    return [F.sum(name).alias(prefix + name) for name in _COUNTS]


def _assign_branch_names(paths: DataFrame, settings: TemplateSettings) -> DataFrame:
    """The name of the `branch` that each `segment` under each node (`host`, `template`) belongs to."""
    node = ["host", "template"]
    well_known = (
        f"urls >= {settings.min_urls} AND labelled >= {max(settings.min_labelled, 1)}"
    )
    leaning = F.expr(f"IF({well_known}, least(3 * unwanted div labelled, 2), NULL)")
    branches = (
        paths.filter("segment IS NOT NULL")
        .groupBy(*node, "segment")
        .agg(*_sum_counts())
    )
    branches = stage(branches.withColumn("leaning", leaning))
    side = [*node, "leaning"]

    # A two-proportion test of the branch against the rest of its side, multiplied out so that nothing is divided.
    alike = f"""leaning IS NOT NULL AND
        pow(double(unwanted) * side_labelled - double(side_unwanted) * labelled, 2) * side_labelled <=
        pow({settings.max_deviation}, 2) * labelled * (side_labelled - labelled)
            * side_unwanted * (side_labelled - side_unwanted)"""
    tested = join_on(
        branches, branches.groupBy(*side).agg(*_sum_counts("side_")), side
    ).withColumn("alike", F.expr(alike))
    merged = (
        tested.filter("alike")
        .groupBy(*side, "alike")
        .agg(
            F.expr(
                "IF(count(*) > 1, concat('{', min(segment), '..', max(segment), '}'), NULL) AS merged"
            )
        )
    )
    name = f"CASE WHEN urls < {settings.min_urls} THEN '*' ELSE coalesce(merged, segment) END AS branch"
    return join_on(tested, merged, [*side, "alike"], "left").selectExpr(
        *node, "segment", name
    )


def _skip_non_branching_levels(
    paths: DataFrame, settings: TemplateSettings
) -> DataFrame:
    """Move those leading segments of the `rest` into the `template` that leave nothing to decide.

    Under a rare node all are wildcards. Under another, those that all its paths share stay as they are.
    """
    node = ["host", "template"]
    agreeing = "zip_with(min(rest), max(rest), (first, last) -> first <=> last)"
    nodes = (
        paths.filter("size(rest) > 0")
        .groupBy(*node)
        .agg(
            F.expr(f"sum(urls) < {settings.min_urls} AS is_rare"),
            F.expr(
                f"int(array_position(array_append({agreeing}, false), false)) - 1 AS shared"
            ),
        )
    )
    passed = {
        "template": "concat_ws('/', template, IF(is_rare, array_repeat('*', size(rest)), slice(rest, 1, shared)))",
        "rest": "slice(rest, coalesce(shared, 0) + 1, IF(is_rare, 0, size(rest)))",
    }
    return join_on(paths, nodes, node, "left").selectExpr(
        *(f"{passed.get(n, n)} AS {n}" for n in paths.columns)
    )


def _learn_templates(pages: DataFrame, settings: TemplateSettings) -> DataFrame:
    """The `template` and its `purity` for each `host` and `shape` of path. It takes a pass per level that forks."""
    state = LoopState()
    counts = (
        "count(*) AS urls",
        "count(is_unwanted) AS labelled",
        "count_if(is_unwanted) AS unwanted",
    )
    shapes = pages.groupBy("host", "shape").agg(*map(F.expr, counts))
    paths = state.save(
        shapes.selectExpr(
            "*", "'' AS template", "slice(split(shape, '/'), 2, length(shape)) AS rest"
        )
    )
    while (
        not (paths := state.save(_skip_non_branching_levels(paths, settings)))
        .filter("size(rest) > 0")
        .isEmpty()
    ):
        paths = paths.withColumn("segment", F.expr("get(rest, 0)"))
        named = join_on(
            paths,
            _assign_branch_names(paths, settings),
            ["host", "template", "segment"],
            "left",
        )
        grown = {
            "template": F.concat_ws("/", "template", "branch"),
            "rest": F.expr("slice(rest, 2, size(rest))"),
        }
        paths = state.save(named.withColumns(grown).drop("segment", "branch"))

    purity = (F.sum("unwanted") + settings.smoothing) / (
        F.sum("labelled") + 2 * settings.smoothing
    )
    templates = paths.groupBy("host", "template").agg(purity.alias("purity"))
    return stage(
        join_on(paths, templates, ["host", "template"]).select(
            "host", "shape", "template", "purity"
        )
    )


def classify_urls(
    pages: DataFrame,
    rules: Mapping[str, str] | None = None,
    settings: TemplateSettings = TemplateSettings(),
    id_col: str = "page_id",
    url_col: str = "url",
    label_col: str = "unwanted",
) -> DataFrame:
    """Per input row: its id, `host`, `path`, `rule`, `verdict` (allow or block), `template` and `purity`.

    `label_col` is true for unwanted pages, false for wanted ones and null where nobody has looked. The longest of the
    `rules` that fits decides; without one, a URL is blocked if its template is rejected. A template without labels has
    purity 0.5. A URL that is null or lacks `://` has an empty host and path, and is judged with the others of that
    kind. Paths of any length and depth are generalised to their end. Repeated rows count as often as they occur, ids
    may be null, other columns are left out, and no rows give no rows.
    """
    if settings.smoothing <= 0:
        raise ValueError("smoothing must be positive.")
    fitting = match_longest_rule(F.col("host"), F.col("path"), rules or {})
    parsed = pages.select(
        F.col(id_col).alias("id"),
        url_host(F.col(url_col)).alias("host"),
        url_path(F.col(url_col)).alias("path"),
        F.col(label_col).cast("boolean").alias("is_unwanted"),
    ).withColumn("shape", _normalize_path(F.col("path")))
    learned = F.when(F.col("purity") >= settings.min_purity, "block").otherwise("allow")
    return join_on(
        parsed, _learn_templates(parsed, settings), ["host", "shape"]
    ).select(
        F.col("id").alias(id_col),
        "host",
        "path",
        fitting["rule"].alias("rule"),
        F.coalesce(fitting["verdict"], learned).alias("verdict"),
        "template",
        "purity",
    )
