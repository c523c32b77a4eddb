"""Column expressions for parsing URLs and extracting the alias URLs that a page declares."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_remove,
    btrim,
    coalesce,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    translate,
    when,
)

from tableferry.functions.binding import evaluate_once

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
# Also match comments and scripts, so that tags inside them are skipped.
_ALIAS_TAG_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)|(<(?:link|meta)\s[^<>]*>)"
)
_REFRESH_TARGET_PATTERN = r"""(?i)\A[\d.\s]*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]*)"""


def url_host(url: Column) -> Column:
    """Extract the host, from the first `://` up to `/`, `?` or `#`, with ASCII letters lowercased. Empty if absent."""
    return translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`. Empty if absent."""
    return _extract_url_part(url, 2)


def url_address(url: Column) -> Column:
    """Normalize a URL to `://`, host, path and query, dropping the scheme and fragment. Null if there is no host."""
    return when(
        _extract_url_part(url, 1) != "",
        concat(lit("://"), url_host(url), url_path(url), _extract_url_part(url, 3)),
    )


def extract_alias_urls(url: Column, html: Column) -> Column:
    """Extract the normalized addresses of a page's canonical links and meta refresh redirects."""
    tags = array_remove(
        regexp_extract_all(coalesce(html, lit("")), lit(_ALIAS_TAG_PATTERN)), ""
    )
    references = F.filter(
        transform(tags, _extract_alias_target), lambda reference: reference != ""
    )
    return array_compact(
        transform(references, lambda reference: resolve_url(url, reference))
    )


def resolve_url(base_url: Column, reference: Column) -> Column:
    """Resolve a reference against `base_url` to a normalized address. Null for references like `mailto:`."""
    path, query_and_fragment = regexp_extract(
        reference, r"\A[^?#]*", 0
    ), regexp_extract(reference, r"(?s)[?#].*", 0)
    base_dir = regexp_extract(url_path(base_url), r"(?s)\A(.*)/", 1)
    full_path = when(path == "", url_path(base_url)).when(path.startswith("/"), path)
    full_path = _remove_dot_segments(
        full_path.otherwise(concat(base_dir, lit("/"), path))
    )
    absolute_url = (
        when(reference.rlike(r"\A[A-Za-z][A-Za-z0-9+.-]*://"), reference)
        .when(reference.startswith("//"), concat(lit(":"), reference))
        .when(reference.startswith("#"), base_url)
        .when(
            ~reference.rlike(r"\A[^/?#]*:"),
            concat(lit("://"), url_host(base_url), full_path, query_and_fragment),
        )
    )
    return evaluate_once(absolute_url, url_address)


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group)


def _extract_attribute(tag: Column, name: str) -> Column:
    raw_value = regexp_extract(
        tag, rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|[^\s>]*)""", 1
    )
    return btrim(raw_value, lit("\"' \t\r\n"))


def _extract_alias_target(tag: Column) -> Column:
    is_canonical = tag.ilike("<link%") & _extract_attribute(tag, "rel").rlike(
        r"(?i)(\A|\s)canonical(\s|\z)"
    )
    is_refresh = tag.ilike("<meta%") & _extract_attribute(tag, "http-equiv").ilike(
        "refresh"
    )
    refresh_target = regexp_extract(
        _extract_attribute(tag, "content"), _REFRESH_TARGET_PATTERN, 1
    )
    return replace(
        when(is_canonical, _extract_attribute(tag, "href")).when(
            is_refresh, refresh_target
        ),
        lit("&amp;"),
        lit("&"),
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = regexp_extract(acc, r"(?s)\A(.*)/", 1)
        return (
            when(segment == "/..", parent)
            .when(segment == "/.", acc)
            .otherwise(concat(acc, segment))
        )

    segments = regexp_extract_all(
        regexp_replace(path, r"(/\.\.?)\z", "$1/"), lit("/[^/]*"), 0
    )
    return aggregate(segments, lit(""), apply_segment)
