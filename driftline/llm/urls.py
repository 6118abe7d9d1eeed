"""URL host and path extraction and manual allow/block rules, using only built-in Spark functions."""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract, struct, translate, when

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Rule(NamedTuple):
    """An allow or block rule for paths with the prefix `path` on `host` and all its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


def host(url: Column | str) -> Column:
    """Extract the host, from the first `://` up to `/`, `?` or `#`, and lowercase its ASCII letters.

    Returns an empty string if the URL is null or has no `://`.
    """
    return translate(
        regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, 1),
        _UPPER,
        _UPPER.lower(),
    )


def path(url: Column | str) -> Column:
    """Extract the path, without query string or fragment. Returns an empty string if the URL is null or has no `://`."""
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, 2)


def longest_matching_rule(
    rules: Sequence[Rule], url_host: Column, url_path: Column
) -> Column:
    """Return the longest matching rule as a struct of `rule` (host plus path) and `verdict`, or null if none match.

    Ties go to the rule listed first.
    """
    match_exprs = [
        when(
            ((url_host == rule.host) | url_host.endswith(f".{rule.host}"))
            & url_path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return coalesce(
        *match_exprs, lit(None).cast("struct<rule: string, verdict: string>")
    )
