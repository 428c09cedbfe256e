"""Classify URLs with explicit rules, falling back to path templates learned from labelled pages.

Each host's paths form a prefix tree. Numbers and identifiers are first replaced with placeholders.
Then, at each level, branches whose labels do not differ significantly from their siblings' are
merged into ``*``, pooling their counts for deeper levels. Each leaf is a template such as
``/forum/*/{n}.html``.

The tree is built by aggregating and joining a table of counts, so no host has to fit in one task.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drillframe.sources.inline import create_dataframe
from drillframe.sources.storage import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*+)([^?#]*+)"
_IDENTIFIER_PATTERN = (
    r"(?i)(?<![0-9a-z-])(?=[0-9-]*+[a-f])(?=[a-f-]*+[0-9])[0-9a-f-]{12,}+(?![0-9a-z])"
)
_COUNT_COLUMNS = ("n_urls", "n_labelled", "n_bad")
_PARENT_KEYS = ["host", "template"]
_MAX_BROADCAST_RULE_CHARS = 10_000_000


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching ``path`` as a prefix."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class TreeSettings:
    """Settings for learning and scoring URL templates.

    A branch keeps its literal segment if it has at least ``min_urls`` URLs and either has no
    siblings or differs from their bad-page rate by at least ``min_z`` standard errors. Beyond
    ``max_depth``, a branch is expanded only if it has distinct path suffixes and both good and bad
    pages; other suffixes cannot be distinguished and collapse to ``**``. A template's bad-page rate
    is smoothed towards its host's rate, and the host's towards the global rate, with a pseudocount
    of ``prior_pages``. A template is blocked if its smoothed rate is at least ``reject_at``.
    """

    min_urls: int = 5
    min_z: float = 3.0
    max_depth: int = 6
    prior_pages: float = 5.0
    reject_at: float = 0.5


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, and lowercase A-Z."""
    host = F.coalesce(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2), F.lit(""))


def learn_templates(
    pages: DataFrame, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Learn per-host path templates from all rows of ``url`` and ``is_bad`` (null if unlabelled).

    Returns a materialized DataFrame with one row per ``host`` and ``shape`` (a path with
    placeholders for numbers and identifiers), containing its ``template``, the template's smoothed
    ``bad_share``, and ``is_rejected``. If there are no labels, nothing is rejected.
    """
    shapes = pages.groupBy(
        url_host("url").alias("host"), _normalize_path(url_path("url")).alias("shape")
    ).agg(
        F.count("*").alias("n_urls"),
        F.count("is_bad").alias("n_labelled"),
        F.count_if("is_bad").alias("n_bad"),
    )
    segments = F.array_remove(F.split("shape", "/"), "")
    shapes = materialize(
        shapes.withColumns({"segments": segments, "template": F.lit("")})
    )
    depth, global_bad_rate = shapes.agg(
        F.max(F.size("segments")), F.try_divide(F.sum("n_bad"), F.sum("n_labelled"))
    ).first()
    for _ in range(min(depth or 0, settings.max_depth)):
        shapes = materialize(_extend_templates_one_level(shapes, settings))
    if (depth or 0) > settings.max_depth:
        shapes = _build_path_templates(shapes, settings)

    def smooth_bad_rate(prior: Column) -> Column:
        weight = settings.prior_pages
        return (F.col("n_bad") + weight * prior) / (F.col("n_labelled") + weight)

    host_priors = _sum_counts(shapes, "host").select(
        "host", smooth_bad_rate(F.lit(global_bad_rate or 0.0)).alias("prior")
    )
    leaves = _sum_counts(shapes, *_PARENT_KEYS).join(materialize(host_priors), "host")
    leaves = leaves.select(
        *_PARENT_KEYS, smooth_bad_rate(F.col("prior")).alias("bad_share")
    )
    return materialize(
        shapes.join(materialize(leaves), _PARENT_KEYS).select(
            "host",
            "shape",
            F.coalesce(F.nullif("template", F.lit("")), F.lit("/")).alias("template"),
            "bad_share",
            (F.col("bad_share") >= settings.reject_at).alias("is_rejected"),
        )
    )


def classify_urls(
    pages: DataFrame, templates: DataFrame, rules: Sequence[Rule] = ()
) -> DataFrame:
    """Assign a ``verdict`` of ``allow`` or ``block`` to each row of ``page_id`` and ``url``.

    The longest matching rule applies and is reported in ``rule``; block rules win ties. If no rule
    matches, the verdict is based on the ``bad_share`` of the URL's ``template`` from
    ``learn_templates``, and URLs with an unseen shape are allowed. A URL that is null or lacks
    ``://`` has an empty ``host`` and ``path``. Duplicate input rows are preserved.
    """
    urls = pages.select(
        "page_id", url_host("url").alias("host"), url_path("url").alias("path")
    )
    urls = _with_longest_rule(urls, rules).withColumn(
        "shape", _normalize_path(F.col("path"))
    )
    template_verdict = F.when(F.col("is_rejected"), BLOCK).otherwise(ALLOW)
    return urls.join(templates, ["host", "shape"], "left").select(
        "page_id",
        "host",
        "path",
        F.col("fit.name").alias("rule"),
        F.coalesce("fit.verdict", template_verdict).alias("verdict"),
        "template",
        "bad_share",
    )


def _normalize_path(path: Column) -> Column:
    return F.regexp_replace(
        F.regexp_replace(path, _IDENTIFIER_PATTERN, "{id}"), "[0-9]++", "{n}"
    )


def _sum_counts(df: DataFrame, *keys: str, prefix: str = "") -> DataFrame:
    return df.groupBy(*keys).agg(
        *(F.sum(name).alias(prefix + name) for name in _COUNT_COLUMNS)
    )


def _build_path_templates(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Extend templates until no segments remain, excluding completed shapes from later passes."""
    completed = []
    while True:
        completed.append(shapes.filter("size(segments) = 0"))
        shapes = shapes.filter("size(segments) > 0")
        if shapes.isEmpty():
            return reduce(DataFrame.unionByName, completed)
        shapes = materialize(_skip_to_branch_point(shapes, settings))
        if not shapes.filter("size(segments) > 0").isEmpty():
            shapes = materialize(_extend_templates_one_level(shapes, settings))


def _skip_to_branch_point(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Extend each template in one pass through all levels that need no sibling comparison.

    Suffixes that cannot separate good from bad pages collapse to ``**``. Nodes with fewer than
    ``min_urls`` URLs get one ``*`` per segment. Otherwise, the longest common prefix of the
    remaining segments is appended, since those segments have no siblings.
    """
    nodes = shapes.groupBy(*_PARENT_KEYS).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        F.min("segments").alias("lowest"),
        F.max("segments").alias("highest"),
    )
    segment_matches = F.zip_with(
        "lowest", "highest", lambda low, high: low.eqNullSafe(high)
    )
    nodes = nodes.select(
        *_PARENT_KEYS,
        F.expr("n_bad IN (0, n_labelled) OR lowest = highest").alias("is_settled"),
        (F.col("n_urls") < settings.min_urls).alias("is_rare"),
        (F.array_position(segment_matches, False) - 1).cast("int").alias("n_shared"),
    )
    next_segments = (
        F.when(F.col("is_settled"), F.array(F.lit("**")))
        .when(F.col("is_rare"), F.array_repeat(F.lit("*"), F.size("segments")))
        .otherwise(F.slice("segments", 1, F.col("n_shared")))
    )
    updated_columns = {
        "template": F.concat_ws("/", "template", next_segments),
        "segments": _segments_after(
            F.expr("if(is_settled OR is_rare, size(segments), n_shared)")
        ),
    }
    return (
        shapes.join(materialize(nodes), _PARENT_KEYS)
        .withColumns(updated_columns)
        .select(shapes.columns)
    )


def _segments_after(count: Column | int) -> Column:
    return F.slice("segments", count + 1, F.size("segments"))


def _extend_templates_one_level(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Append the next segment to each template, or ``*`` if it does not qualify as a literal.

    Branches with a significantly higher bad-page rate than their siblings are split off first. The
    rest are retested without them; otherwise one bad branch would make all others look unusually
    good.
    """
    shapes = shapes.withColumns(
        {"segment": F.get("segments", 0), "segments": _segments_after(1)}
    )
    branches = materialize(
        _sum_counts(shapes.filter("segment IS NOT NULL"), *_PARENT_KEYS, "segment")
    )
    branches = branches.join(
        materialize(_sum_counts(branches, *_PARENT_KEYS, prefix="all_")), _PARENT_KEYS
    )
    has_min_urls = F.col("n_urls") >= settings.min_urls
    is_high_outlier = has_min_urls & (_two_proportion_z_score("all_") >= settings.min_z)
    baseline_counts = materialize(
        _sum_counts(branches.filter(~is_high_outlier), *_PARENT_KEYS, prefix="usual_")
    )
    is_only_child = F.col("n_urls") == F.col("all_n_urls")
    literal_branches = branches.join(baseline_counts, _PARENT_KEYS, "left").filter(
        is_high_outlier
        | has_min_urls
        & (is_only_child | (_two_proportion_z_score("usual_") <= -settings.min_z))
    )
    literal_branches = materialize(
        literal_branches.select(
            *_PARENT_KEYS, "segment", F.col("segment").alias("name")
        )
    )
    next_segment = F.when(F.col("segment").isNotNull(), F.coalesce("name", F.lit("*")))
    return (
        shapes.join(literal_branches, [*_PARENT_KEYS, "segment"], "left")
        .withColumn("template", F.concat_ws("/", "template", next_segment))
        .drop("segment", "name")
    )


def _two_proportion_z_score(prefix: str) -> Column:
    """Return a branch's two-proportion z-score against the rest of its pool, or 0 if undefined."""
    n_branch = F.col("n_labelled")
    n_pool = F.col(f"{prefix}n_labelled")
    pooled_rate = F.try_divide(F.col(f"{prefix}n_bad"), n_pool)
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * n_branch
        * (1 - F.try_divide(n_branch, n_pool))
    )
    stddev = F.sqrt(F.greatest(variance, F.lit(0.0)))
    return F.coalesce(
        F.try_divide(F.col("n_bad") - n_branch * pooled_rate, stddev), F.lit(0.0)
    )


def _with_longest_rule(urls: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the longest matching rule as ``fit``, using one host-suffix join per DNS label count."""
    rules_by_label_count: dict[int, dict[str, list[dict]]] = {}
    for verdict, host, path in rules:
        if verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule's verdict is {ALLOW} or {BLOCK}, not {verdict}")
        entry = {
            "length": len(host + path),
            "verdict": verdict,
            "name": host + path,
            "start": path,
        }
        rules_by_label_count.setdefault(host.count(".") + 1, {}).setdefault(
            host, []
        ).append(entry)
    can_broadcast = (
        sum(len(host + path) for _, host, path in rules) <= _MAX_BROADCAST_RULE_CHARS
    )

    rule_type = "struct<length: bigint, verdict: string, name: string, start: string>"
    urls = urls.withColumn("fit", F.lit(None).cast(rule_type))
    for label_count, rules_by_host in rules_by_label_count.items():
        schema = f"ending string, entries array<{rule_type}>"
        rules_df = create_dataframe(urls.sparkSession, rules_by_host.items(), schema)
        join_condition = F.substring_index("host", ".", -label_count) == F.col("ending")
        matching_rules = F.filter(
            "entries", lambda entry: F.col("path").startswith(entry["start"])
        )
        urls = (
            urls.join(
                F.broadcast(rules_df) if can_broadcast else rules_df,
                join_condition,
                "left",
            )
            .withColumn("fit", F.greatest("fit", F.array_max(matching_rules)))
            .drop("ending", "entries")
        )
    return urls
