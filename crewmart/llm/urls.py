"""Column expressions for parsing URLs and extracting links from an HTML head."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    btrim,
    coalesce,
    concat,
    concat_ws,
    greatest,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    size,
    split,
    substring_index,
    transform,
    when,
)

from crewmart.llm.words import lower_ascii

# Query parameters used only for traffic attribution.
TRACKING_PARAMETER_PATTERN = r"(?i)\A(utm_[a-z]+|fbclid|gclid|msclkid)(=|\z)"

# Also matches comments and scripts, so that tags inside them are skipped.
LINK_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*)>)"
)
REFRESH_TARGET_PATTERN = r"""(?is)\A[\s\d.]*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]*)"""


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty if absent."""
    return lower_ascii(_extract_or_empty(url, r"://([^/?#]*)"))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty if absent."""
    return _extract_or_empty(url, r"://[^/?#]*([^?#]*)")


def url_address(url: Column) -> Column:
    """Normalize a URL to ``host/path?query`` so that equivalent URLs compare equal. Null if it has no host.

    Strips the scheme, user info, default port, fragment, tracking parameters, index file and trailing slash.
    """
    host = regexp_replace(url_host(url), r"(?s)\A.*@|\.?(:(80|443)?)?\z", "")
    path = regexp_replace(url_path(url), r"/(index\.html?)?\z", "")
    params = split(_extract_or_empty(url, r"://[^?#]*\??([^#]*)"), "&")
    query = array_join(
        F.filter(
            params,
            lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETER_PATTERN),
        ),
        "&",
    )
    location = concat(host, when(path == "", "/").otherwise(path))
    return when(host != "", concat_ws("?", location, nullif(query, lit(""))))


def declared_targets(html: Column) -> Column:
    """Extract the unresolved targets of a page's canonical links and meta refreshes."""

    def extract_target(tag: Column) -> Column:
        is_canonical = tag.rlike(r"(?i)\Alink") & _extract_attribute(tag, "rel").rlike(
            r"(?i)(\A|\s)canonical(\s|\z)"
        )
        is_refresh = tag.rlike(r"(?i)\Ameta") & (
            lower(_extract_attribute(tag, "http-equiv")) == "refresh"
        )
        refresh_target = regexp_extract(
            _extract_attribute(tag, "content"), REFRESH_TARGET_PATTERN, 1
        )
        raw_target = when(is_canonical, _extract_attribute(tag, "href")).when(
            is_refresh, refresh_target
        )
        return replace(btrim(raw_target, lit(" \t\r\n")), lit("&amp;"), lit("&"))

    tags = array_remove(regexp_extract_all(html, lit(LINK_TAG_PATTERN), 1), "")
    return F.filter(transform(tags, extract_target), lambda reference: reference != "")


def resolve(base: Column, reference: Column) -> Column:
    """Resolve a reference against the ``base`` URL (RFC 3986, section 5.2)."""
    origin, path = _extract_or_empty(base, r"(?s)\A(.*?://[^/?#]*)"), _extract_or_empty(
        reference, r"\A([^?#]*)"
    )
    base_dir = coalesce(regexp_substr(url_path(base), lit(r"(?s)\A.*/")), lit("/"))
    merged = (
        when(path == "", url_path(base))
        .when(path.startswith("/"), path)
        .otherwise(concat(base_dir, path))
    )
    return (
        when(reference.rlike(r"\A[A-Za-z][A-Za-z0-9+.-]*:"), reference)
        .when(
            reference.startswith("//"),
            concat(substring_index(base, "//", 1), reference),
        )
        .when(
            reference.startswith("#"), concat(substring_index(base, "#", 1), reference)
        )
        .otherwise(
            concat(
                origin,
                _remove_dot_segments(merged),
                _extract_or_empty(reference, r"(?s)([?#].*)"),
            )
        )
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(1)))
        return (
            when(segment == ".", acc)
            .when(segment == "..", parent)
            .otherwise(array_append(acc, segment))
        )

    segments = split(regexp_replace(path, r"(/\.\.?)\z", "$1/"), "/")
    return array_join(
        aggregate(segments, array().cast("array<string>"), apply_segment), "/"
    )


def _extract_attribute(tag: Column, name: str) -> Column:
    return btrim(
        regexp_extract(tag, rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|[^\s"']*)""", 1),
        lit("\"'"),
    )


def _extract_or_empty(text: Column, pattern: str) -> Column:
    return coalesce(regexp_extract(text, pattern, 1), lit(""))
