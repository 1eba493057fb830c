"""Extract hosts and article IDs from URLs."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract,
    replace,
    substring_index,
)

# Captures the host per RFC 3986's generic syntax. Spark's parse_url fails on any URL that contains a space.
_HOST_PATTERN = r"\A(?:[^:/?#]+:)?//(?:[^/?#]*@)?(\[[^\]/?#]*\]|[^:/?#]*)"


def url_host(url: Column) -> Column:
    """Extract the lowercase host without user info or port, or null if the URL has no host."""
    return nullif(lower(regexp_extract(url, _HOST_PATTERN, 1)), lit(""))


def matches_domains(url: Column, domains: Iterable[str]) -> Column:
    """Check whether the host is one of the domains or a subdomain of one. Never returns null."""
    dotted_host = concat_ws("", lit("."), lower(regexp_extract(url, _HOST_PATTERN, 1)))
    return reduce(
        or_,
        (dotted_host.endswith(f".{domain.lower()}") for domain in domains),
        lit(False),
    )


def article_id_from_url(url: Column) -> Column:
    """Extract the text after the last '/', with '.html' removed. Any query string remains part of the ID."""
    return replace(substring_index(url, "/", -1), lit(".html"))
