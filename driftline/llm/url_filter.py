"""Filter URLs with a per-host tree of path templates, using only built-in Spark functions.

Sites generate pages from a few templates, such as `/forum/*/reply`, and pages that share a template tend to be of
similar quality. The tree is built for all hosts at once, one path level per iteration:

1. Replace variable segments with wildcards. Numbers and IDs are detected by pattern (`p#.html`, `#id`), and any
   other segment is treated as variable (`*`) if few URLs share it.
2. Merge branches whose bad-label rate does not differ significantly from their siblings' into `*`, pooling their
   labels from that level on. A frequent branch with too few labels to test stays separate.
3. Reject a template if its bad-label rate is still high after smoothing towards the global rate.

Only counts are aggregated per host or branch, and joins on them are salted, so heavy skew towards one host is safe.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    get,
    least,
    lit,
    regexp_count,
    regexp_replace,
    split,
    sqrt,
    when,
)

from driftline.llm import urls
from driftline.operators.skew import salted_join
from driftline.sources.workspace import materialize

WILDCARD = "*"

_COUNTS = ("n_urls", "n_labelled", "n_bad")


@dataclass(frozen=True)
class TreeSettings:
    """Settings for building the path template tree.

    Attributes:
        min_urls: Minimum URL count for a segment to be treated as a constant.
        min_labels: Minimum label count for a branch to be tested against its siblings.
        min_z: Z-score above which a branch differs significantly from its siblings.
        prior_labels: Smoothing pseudo-count, applied at the global bad-label rate.
        min_purity: Smoothed bad-label rate at or above which a template is rejected.
        max_levels: Maximum tree depth. The last level treats the rest of the path as one segment.
    """

    min_urls: int = 5
    min_labels: int = 3
    min_z: float = 2.5
    prior_labels: float = 4.0
    min_purity: float = 0.75
    max_levels: int = 6


def classify_urls(
    pages: DataFrame,
    rules: Sequence[urls.Rule] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Return each row's `page_id`, `host`, `path`, `rule`, `verdict`, `template` and template `purity`.

    `pages` needs `page_id`, `url` and `is_bad` (null if unlabelled); other columns are ignored. The verdict comes
    from `urls.longest_matching_rule`, falling back to `block` for rejected templates and `allow` otherwise.
    Templates without labels are never rejected. Null and malformed URLs are grouped under an empty host and path.
    Duplicate rows are all counted and all appear in the output.
    """
    parsed = pages.select(
        "page_id",
        "is_bad",
        urls.host("url").alias("host"),
        urls.path("url").alias("path"),
    )
    parsed = materialize(parsed.withColumn("shape", _path_shape(col("path"))))
    with_templates = salted_join(
        parsed, path_templates(parsed, settings), ["host", "shape"], "page_id, path"
    )

    matched_rule = urls.longest_matching_rule(rules, col("host"), col("path"))
    verdict = coalesce(
        matched_rule["verdict"], when(col("rejected"), "block").otherwise("allow")
    )
    classified = with_templates.withColumns(
        {"rule": matched_rule["rule"], "verdict": verdict}
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def path_templates(parsed_urls: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return the `template`, its smoothed `purity` and its `rejected` flag for each `host` and path `shape`."""
    counts = (
        expr("count(*) AS n_urls"),
        expr("count(is_bad) AS n_labelled"),
        expr("count_if(is_bad) AS n_bad"),
    )
    shapes = parsed_urls.groupBy("host", "shape").agg(*counts)
    segments = split("shape", "/", settings.max_levels + 1)
    shapes = materialize(
        shapes.withColumns({"segments": segments, "template": lit("")})
    )
    global_stats = shapes.selectExpr(
        "max(size(segments)) AS depth",
        "try_divide(sum(n_bad), sum(n_labelled)) AS prior",
    )
    depth, prior = global_stats.first()

    for level in range(1, depth or 0):
        shapes = materialize(
            _extend_templates(
                shapes.withColumn("segment", get("segments", level)), settings
            )
        )

    purity = (col("n_bad") + settings.prior_labels * (prior or 0.0)) / (
        col("n_labelled") + settings.prior_labels
    )
    is_rejected = (purity >= settings.min_purity) & (col("n_bad") > 0)
    verdicts = _sum_counts(shapes, "host", "template").withColumns(
        {"purity": purity, "rejected": is_rejected}
    )
    verdicts = materialize(verdicts.drop(*_COUNTS))
    return materialize(
        salted_join(
            shapes.select("host", "shape", "template"),
            verdicts,
            ["host", "template"],
            "shape",
        )
    )


def looks_like_junk(html: Column | str) -> Column:
    """Flag pages with no visible words, or at least one noise symbol per three words. Returns null for null HTML.

    This is a heuristic label for unlabelled crawls. Noisy labels are acceptable because only templates that are
    almost entirely junk get rejected.
    """
    text = regexp_replace(
        html, r"(?is)<(?:(script|style)\b.*?(?:</\1>|\z)|[^<>]*+>)", " "
    )
    return 3 * regexp_count(text, lit(r"[|!#$%*]|&amp;")) >= regexp_count(
        text, lit(r"\p{L}+")
    )


def _path_shape(path: Column) -> Column:
    """Replace IDs with `#id` and numbers with `#`, which is a safe placeholder because paths never contain it."""
    id_pattern = r"(?i)(?<![a-z0-9])(?:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9a-f]{16,}+)(?![a-z0-9])"
    return regexp_replace(
        regexp_replace(path, id_pattern, "#id"), r"(?<!%|%[0-9A-Fa-f])[0-9]+", "#"
    )


def _sum_counts(df: DataFrame, *group_cols: str) -> DataFrame:
    return df.groupBy(*group_cols).agg(*(F.sum(name).alias(name) for name in _COUNTS))


def _extend_templates(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Append each shape's `segment` to its template if it forms a separate branch, or the wildcard otherwise."""
    node_keys = ["host", "template"]
    branches = materialize(
        _sum_counts(shapes.filter("segment IS NOT NULL"), *node_keys, "segment")
    )
    nodes = _sum_counts(branches, *node_keys).selectExpr(
        *node_keys, "n_labelled AS node_labelled", "n_bad AS node_bad"
    )
    frequent = salted_join(
        branches.filter(col("n_urls") >= settings.min_urls), nodes, node_keys, "segment"
    )

    # Two-proportion z-test of each branch against its siblings combined.
    n_branch = col("n_labelled")
    n_siblings = expr("node_labelled - n_labelled")
    p_pooled = expr("node_bad / node_labelled")
    p_diff = col("n_bad") / n_branch - expr("node_bad - n_bad") / n_siblings
    is_significant = F.abs(p_diff) > settings.min_z * sqrt(
        p_pooled * (1 - p_pooled) * (1 / n_branch + 1 / n_siblings)
    )
    is_separate = when(
        least(n_branch, n_siblings) >= max(settings.min_labels, 1), is_significant
    ).otherwise(True)
    separate_branches = frequent.filter(is_separate).select(
        *node_keys, "segment", col("segment").alias("branch")
    )

    with_branches = salted_join(
        shapes, materialize(separate_branches), [*node_keys, "segment"], "shape", "left"
    )
    next_segment = when(col("segment").isNotNull(), coalesce("branch", lit(WILDCARD)))
    return with_branches.withColumn(
        "template", concat_ws("/", "template", next_segment)
    ).drop("segment", "branch")
