"""URL filtering with explicit rules and path templates learned from labelled pages.

Each host's paths form a tree, which is traversed level by level. Variable segments become
wildcards, and siblings whose labels do not differ significantly are merged into one branch along
with their subtrees. A template is rejected if its smoothed bad-page rate is high, so URLs that
have never been fetched can be classified too.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame

from crashmart.functions.expressions import literal, aliased_columns
from crashmart.llm.frames import PassthroughColumns, materialize, workspace
from crashmart.operators.joins import salted_join, with_group_totals
from crashmart.runtime.scratch import ScratchDir

_HOST_AND_PATH_PATTERN = "'://([^/?#]*)([^?#]*)'"
_HTML_MARKUP_PATTERN = r"r'(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*>'"
_COUNT_COLUMNS = ("urls", "labelled", "bad")


class Rule(NamedTuple):
    """An allow or block rule for a ``path`` prefix on a host and its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The concatenated host and path, which identifies the rule in the output."""
        return self.host + self.path


@dataclass(frozen=True)
class TreeSettings:
    """Settings for learning and scoring path templates.

    A segment keeps its own branch if at least ``min_urls`` URLs use it and it either has no
    siblings or its bad-page rate is more than ``min_z`` standard errors from theirs.
    ``prior_pages`` is the pseudo-count that smooths a template's purity (its bad-page rate)
    towards the rest of its host, and that rate in turn towards the corpus. A template is rejected
    if its purity is at least ``reject_at``.
    """

    min_urls: int = 3
    min_z: float = 2.0
    prior_pages: float = 4.0
    reject_at: float = 0.6


def label_junk_pages(pages: DataFrame, max_symbol_ratio: float = 0.04) -> DataFrame:
    """Label each ``url`` as ``bad`` if the visible text of its ``html`` is empty or symbol-heavy.

    Pages with null ``html`` get a null label.
    """
    visible_text = pages.selectExpr(
        "url", f"regexp_replace(html, {_HTML_MARKUP_PATTERN}, '') AS shown"
    )
    symbol_count = "regexp_count(shown, '[#*$%|!]')"
    return visible_text.selectExpr(
        "url", f"{symbol_count} >= {max_symbol_ratio} * length(trim(shown)) AS bad"
    )


def _parse_urls(df: DataFrame) -> DataFrame:
    """Add ``host``, ``path`` and ``shape`` (the path with ids and numbers as wildcards)."""
    host, path = (
        f"coalesce(regexp_extract(url, {_HOST_AND_PATH_PATTERN}, {n}), '')"
        for n in (1, 2)
    )
    host = f"translate({host}, '{ascii_uppercase}', '{ascii_lowercase}')"
    masked_path = r"regexp_replace(path, r'(?i)\b[0-9a-f][0-9a-f-]{15,}+', '{id}')"
    segments = f"array_remove(split(regexp_replace({masked_path}, '[0-9]+', '{{n}}'), '/'), '')"
    parsed = df.select("*", *aliased_columns(host=host, path=path))
    return parsed.select("*", *aliased_columns(shape=f"array_join({segments}, '/')"))


def _extend_templates(
    shapes: DataFrame, settings: TreeSettings, scratch: ScratchDir
) -> DataFrame:
    """Move each shape's next segment from ``rest`` to ``template``, as ``*`` if it is merged.

    Levels that need no comparison are consumed in one step: the common prefix of all shapes
    under a template, or all remaining segments under a template with too few URLs to branch.
    """
    parent_keys = ["host", "template"]
    branch_keys = ["host", "template", "segment"]
    shapes = shapes.selectExpr("*", "get(rest, 0) AS segment")
    sums = {name: f"sum({name})" for name in _COUNT_COLUMNS}
    min_max = {"lowest": "min(rest)", "highest": "max(rest)"}
    branches = scratch.keep(
        shapes.groupBy(*branch_keys).agg(*aliased_columns(**sums, **min_max))
    )
    parent_totals = {f"all_{name}": total for name, total in sums.items()}
    segment_matches = "zip_with(min(lowest), max(highest), (low, high) -> low <=> high)"
    prefix_length = (
        f"int(array_position(array_append({segment_matches}, false), false)) - 1"
    )
    branch_stats = with_group_totals(
        branches, parent_keys, "segment", **parent_totals, shared=prefix_length
    )

    sibling_labelled = "(all_labelled - labelled)"
    rate = "try_divide(all_bad, all_labelled)"
    rate_diff = (
        f"try_divide(bad, labelled) - try_divide(all_bad - bad, {sibling_labelled})"
    )
    variance = f"{rate} * (1 - {rate}) * (try_divide(1, labelled) + try_divide(1, {sibling_labelled}))"
    is_significant = f"abs({rate_diff}) > {settings.min_z} * sqrt({variance})"
    decision_cols = aliased_columns(
        stays=f"urls >= {settings.min_urls} AND (urls = all_urls OR {is_significant})",
        levels=f"if(all_urls < {settings.min_urls}, NULL, greatest(shared, 1))",
    )
    joined = salted_join(
        shapes, branch_stats.select(*branch_keys, *decision_cols), branch_keys, "shape"
    )
    n_levels = "coalesce(levels, size(rest))"
    suffix = f"if(stays, '/' || array_join(slice(rest, 1, {n_levels}), '/'), repeat('/*', {n_levels}))"
    updated_cols = aliased_columns(
        template=f"template || {suffix}",
        rest=f"slice(rest, {n_levels} + 1, size(rest))",
    )
    return scratch.keep(joined.select("host", "shape", *sums, *updated_cols))


def _learn_templates(urls: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return the ``template`` and its ``purity`` for each ``host`` and ``shape`` in ``urls``."""

    def smooth_rate(bad: str, labelled: str, prior: str) -> str:
        pseudo_count = literal(float(settings.prior_pages))
        return (
            f"try_divide({bad} + {pseudo_count} * {prior}, {labelled} + {pseudo_count})"
        )

    with workspace(urls.sparkSession) as scratch:
        distinct_urls = _parse_urls(
            urls.groupBy("url").agg(*aliased_columns(bad="max(bad)"))
        )
        counts = aliased_columns(
            urls="count(*)", labelled="count(bad)", bad="count_if(bad)", template="''"
        )
        segments = "array_remove(split(shape, '/'), '') AS rest"
        shape_counts = distinct_urls.groupBy("host", "shape").agg(*counts)
        shapes = scratch.keep(shape_counts.selectExpr("*", segments))
        global_rate = shapes.selectExpr(
            "coalesce(try_divide(sum(bad), sum(labelled)), 0)"
        ).first()[0]
        iterations = [shapes]
        while not (pending := iterations[-1].filter("size(rest) > 0")).isEmpty():
            iterations.append(_extend_templates(pending, settings, scratch))
        shapes = (
            reduce(DataFrame.unionByName, iterations)
            .filter("size(rest) = 0")
            .drop("rest")
        )

        for scope, keys in (("host", ["host"]), ("leaf", ["host", "template"])):
            totals = {f"{scope}_{name}": f"sum({name})" for name in ("labelled", "bad")}
            shapes = scratch.keep(with_group_totals(shapes, keys, "shape", **totals))
        host_prior = smooth_rate(
            "host_bad - leaf_bad", "host_labelled - leaf_labelled", literal(global_rate)
        )
        output_cols = aliased_columns(
            template="if(template = '', '/', template)",
            purity=smooth_rate("leaf_bad", "leaf_labelled", host_prior),
        )
        return materialize(shapes.select("host", "shape", *output_cols))


def _longest_matching_rule(rules: Sequence[Rule]) -> str:
    """Build SQL for the longest matching rule's ``name`` and ``verdict``; ties go to the first."""
    cases = [
        f"WHEN endswith('.' || host, {literal('.' + rule.host)})"
        f" AND startswith(path, {literal(rule.path)})"
        f" THEN struct({literal(rule.name)} AS name, {literal(rule.verdict)} AS verdict)"
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    null_struct = "CAST(NULL AS STRUCT<name: STRING, verdict: STRING>)"
    return f"CASE {' '.join(cases)} END" if cases else null_struct


def classify_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: Sequence[Rule] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` for each ``url``.

    The verdict, ``allow`` or ``block``, comes from the longest matching rule, falling back to the
    template. ``labels`` has a ``url`` and a ``bad`` flag, where null means unknown. URLs are
    deduplicated for training and count as bad if any of their labels is bad. Without labels, only
    rules can block a URL.

    A null URL, or one without ``://``, gets an empty host and path and is classified as usual.
    All rows are returned, and existing columns with the same names are replaced.
    """
    unlabelled = pages.selectExpr("url", "boolean(NULL) AS bad")
    urls = labels.selectExpr("url", "boolean(bad) AS bad").unionByName(unlabelled)
    templates = _learn_templates(urls, settings)

    passthrough = PassthroughColumns(pages, url="url")
    parsed = _parse_urls(passthrough.rows)
    template_verdict = f"if(purity >= {settings.reject_at}, 'block', 'allow')"
    classified = (
        salted_join(parsed, templates, ["host", "shape"], "url")
        .select("*", *aliased_columns(fit=_longest_matching_rule(rules)))
        .select(
            "*",
            *aliased_columns(
                rule="fit.name", verdict=f"coalesce(fit.verdict, {template_verdict})"
            ),
        )
    )
    return passthrough.restore(
        classified, "host", "path", "rule", "verdict", "template", "purity"
    )
