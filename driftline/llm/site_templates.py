"""Extract the main text of web pages by removing each site's template boilerplate.

Every element's subtree is hashed, Spark counts the pages per host that contain each hash, and frequent subtrees are
removed. The count shuffles only hashes, partitioned by hash rather than by host.

Frequency alone fails in two cases. Articles are copied and quoted within a site, so duplicate pages count once and
prose is removed only if it appears on nearly all pages. Hosts with few pages reveal too little of their template, so
boilerplate identified by the page's own markup is removed afterwards (`html_pages.Page.main_text`).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    explode,
    expr,
    greatest,
    lit,
    sort_array,
    when,
    xxhash64,
)

from driftline.llm import urls
from driftline.llm.batches import readable
from driftline.llm.html_pages import Page
from driftline.llm.html_tree import Element
from driftline.operators.skew import salted_join
from driftline.sources.workspace import materialize, materialize_and_count

MAX_BROADCAST_TEMPLATES = 2_000_000  # 16 MB

_OUTLINE_SCHEMA = "page bigint, site bigint, content bigint, keys array<bigint>"
_TEXT_FIELDS = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "text": pa.string(),
    "n_template_blocks": pa.int64(),
}


@dataclass(frozen=True)
class TemplateThresholds:
    """Minimum count and fraction of a host's distinct pages that must contain a subtree for it to be a template."""

    min_pages: int = 3
    min_share: float = 0.002
    min_pages_for_prose: int = 6
    min_share_for_prose: float = 0.9


def extract_main_text(
    pages: DataFrame,
    thresholds: TemplateThresholds = TemplateThresholds(),
    broadcast_templates: int = MAX_BROADCAST_TEMPLATES,
) -> DataFrame:
    """Return `page_id`, `url`, `text` and `n_template_blocks` for every row of `page_id`, `url` and `html`.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with a space.
    Null HTML and pages without an article produce empty text. Pages without a host get only markup-based boilerplate
    removal. Duplicate rows are preserved. Other columns are ignored.

    Up to `broadcast_templates` hashes are sent to every executor. Larger sets are joined, which shuffles the pages.
    """
    site = when(urls.host("url") != "", xxhash64(urls.host("url")))
    pages = pages.select(
        col("page_id").cast("bigint"),
        "url",
        readable("html").alias("html"),
        site.alias("site"),
        xxhash64("page_id", "url").alias("page"),
    )
    outlines = pages.filter("site IS NOT NULL").select("page", "site", "html")
    outlines = materialize(outlines.mapInArrow(_extract_outlines, _OUTLINE_SCHEMA))
    templates, n_templates = materialize_and_count(
        _find_template_keys(outlines, thresholds)
    )

    if n_templates <= broadcast_templates:
        broadcast_keys = np.sort(templates.toArrow()["key"].to_numpy())
    else:
        broadcast_keys = None
        matches = salted_join(
            outlines.select("page", explode("keys").alias("key")),
            templates,
            ["key"],
            "page",
        )
        page_templates = matches.groupBy("page").agg(
            sort_array(collect_set("key")).alias("templates")
        )
        pages = pages.join(page_templates, "page", "left")

    def extract_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            template_keys = (
                batch["templates"].to_pylist()
                if broadcast_keys is None
                else repeat(broadcast_keys)
            )
            results = map(
                _strip_templates,
                batch["html"],
                batch["site"].fill_null(0).to_pylist(),
                template_keys,
            )
            yield pa.record_batch(
                [batch["page_id"], batch["url"], *zip(*results)],
                pa.schema(_TEXT_FIELDS),
            )

    return pages.mapInArrow(
        extract_texts,
        "page_id bigint, url string, text string, n_template_blocks bigint",
    )


def _find_template_keys(
    outlines: DataFrame, thresholds: TemplateThresholds
) -> DataFrame:
    distinct_pages = outlines.groupBy("site", "content").agg(
        F.min("keys").alias("keys")
    )
    site_sizes = outlines.groupBy("site").agg(
        count_distinct("content").alias("site_pages")
    )
    counts = (
        distinct_pages.select("site", explode("keys").alias("key"))
        .groupBy("site", "key")
        .count()
    )
    counts = counts.filter(
        col("count") >= min(thresholds.min_pages, thresholds.min_pages_for_prose)
    )
    min_count = when(
        expr("key & 1 = 1"),
        greatest(
            lit(thresholds.min_pages_for_prose),
            thresholds.min_share_for_prose * col("site_pages"),
        ),
    ).otherwise(
        greatest(lit(thresholds.min_pages), thresholds.min_share * col("site_pages"))
    )
    return (
        salted_join(counts, site_sizes, ["site"], "key", demand=outlines)
        .filter(col("count") >= min_count)
        .select("key")
    )


def _hash_subtrees(page: Page, site: int) -> tuple[list[Element], np.ndarray]:
    """Return a page's subtrees and their keys: the subtree hash XOR the site hash, with the low bit flagging prose."""
    subtrees = list(page.subtrees())
    keys = [
        (element.digest ^ site) & (2**63 - 2) | is_prose
        for element, is_prose in subtrees
    ]
    return [element for element, _ in subtrees], np.array(keys, np.int64)


def _extract_outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        content_hashes, keys = [], []
        for html, site in zip(batch["html"], batch["site"].to_pylist()):
            page = Page(html.as_py())
            content_hashes.append(
                xxhash.xxh64_intdigest(page.main_text()[0].encode()) >> 1
            )
            keys.append(np.unique(_hash_subtrees(page, site)[1]))
        columns = {
            "content": pa.array(content_hashes, pa.int64()),
            "keys": pa.array(keys, pa.list_(pa.int64())),
        }
        yield pa.record_batch({"page": batch["page"], "site": batch["site"], **columns})


def _strip_templates(
    html: pa.Scalar, site: int, templates: np.ndarray | list[int] | None
) -> tuple[str, int]:
    page = Page(html.as_py())
    if templates is None or not len(templates):
        return page.main_text()
    elements, keys = _hash_subtrees(page, site)
    candidate_keys = np.take(templates, np.searchsorted(templates, keys), mode="clip")
    return page.main_text(list(compress(elements, candidate_keys == keys)))
