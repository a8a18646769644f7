"""Column expressions for parsing URLs and extracting the aliases that a page declares."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.text import fold_case, null_default

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
# Also match comments and scripts, so that tags inside them are skipped.
_LINK_OR_META_TAG = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(null_default(url, ""), _URL_PATTERN, group)


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty without ``://``."""
    return fold_case(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty without ``://``."""
    return _extract_url_part(url, 2)


def normalize_url(url: Column) -> Column:
    """Normalize a URL to host, path and query, dropping the scheme and fragment. Returns null if it has no host."""
    path = F.coalesce(F.nullif(extract_path(url), F.lit("")), F.lit("/"))
    return F.concat(
        F.nullif(extract_host(url), F.lit("")), path, _extract_url_part(url, 3)
    )


def resolve(base: Column, reference: Column) -> Column:
    """Resolve a possibly relative ``reference`` against the ``base`` URL. Returns null if it resolves to no host."""
    ref_path, suffix = (
        F.regexp_extract(reference, r"(?s)\A([^?#]*)(.*)", group) for group in (1, 2)
    )
    base_dir = F.regexp_extract(extract_path(base), r"(?s)\A(.*)/", 1)
    path = F.when(ref_path.startswith("/"), ref_path).otherwise(
        F.concat(base_dir, F.lit("/"), ref_path)
    )
    path = F.when(ref_path == "", extract_path(base)).otherwise(
        _remove_dot_segments(path)
    )
    return (
        F.when(reference.rlike(r"\A[A-Za-z][A-Za-z0-9+.-]*://"), reference)
        .when(reference.startswith("//"), F.concat(F.lit("http:"), reference))
        .when(reference.rlike(r"\A(?:[A-Za-z][A-Za-z0-9+.-]*:|#|\z)"), F.lit(None))
        .otherwise(
            F.concat(
                F.lit("http://"), F.nullif(extract_host(base), F.lit("")), path, suffix
            )
        )
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.regexp_replace(acc, r"/[^/]*+\z", "")
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(F.concat_ws("/", acc, segment))
        )

    terminated_path = F.regexp_replace(path, r"(/\.\.?)\z", "$1/")
    return F.aggregate(
        F.split(F.substr(terminated_path, F.lit(2)), "/"), F.lit(""), apply_segment
    )


def _extract_attribute(tag: Column, name: str) -> Column:
    value = F.regexp_extract(tag, rf"""(?is)\s{name}\s*=\s*("[^"]*"|'[^']*'|\S+)""", 1)
    return F.btrim(value, F.lit("\"' \t\r\n"))


def extract_aliases(html: Column) -> Column:
    """Extract the unresolved targets of canonical links and meta refresh redirects. Returns null for null input."""

    def extract_target(tag: Column) -> Column:
        is_canonical = tag.rlike(r"(?i)\Alink") & _extract_attribute(tag, "rel").rlike(
            r"(?i)(?<!\S)canonical(?!\S)"
        )
        is_redirect = tag.rlike(r"(?i)\Ameta") & _extract_attribute(
            tag, "http-equiv"
        ).rlike(r"(?i)\Arefresh\z")
        redirect = F.regexp_extract(
            _extract_attribute(tag, "content"),
            r"""(?is)[;,]\s*(?:url\s*=\s*)?["']?(.*)""",
            1,
        )
        raw_target = F.when(is_canonical, _extract_attribute(tag, "href")).when(
            is_redirect, redirect
        )
        return F.replace(raw_target, F.lit("&amp;"), F.lit("&"))

    return F.array_compact(
        F.transform(
            F.regexp_extract_all(html, F.lit(_LINK_OR_META_TAG), 1), extract_target
        )
    )
