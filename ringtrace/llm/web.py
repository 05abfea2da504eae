"""Column expressions that extract visible text, declared language and URL components from web pages."""

from __future__ import annotations

import re
from html import unescape

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ringtrace.llm.batches import make_row_udf

_MARKUP_PATTERN = (
    r"(?is)<(?:(script|style)\b.*?(?:</\1\s*>|\z)|!--.*?(?:-->|\z)|[^<>]*+>)"
)
# Truncate to eight digits: that already exceeds every code point, and Python rejects integers with thousands of digits.
_DECIMAL_REFERENCE_PATTERN = re.compile("&#0*([0-9]{1,8})[0-9]*")
_ROOT_LANGUAGE_PATTERN = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])"""
)
_META_LANGUAGE_PATTERN = r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])"""
_HOST_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:]*)"
# Registered domain: the last two labels, or three under a country-code second-level domain such as "co.uk".
_DOMAIN_PATTERN = r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+))$"


def _extract_first_group(text: Column, pattern: str) -> Column:
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))


def extract_visible_text(html: Column) -> Column:
    """Replace each tag, comment, script and style with a space, and decode HTML entities as a browser would."""
    unescape_udf = make_row_udf(SparkSession.active(), _unescape_html, "string")
    return unescape_udf(F.regexp_replace(html, _MARKUP_PATTERN, " ").cast("binary"))


def _unescape_html(text: bytes | None) -> str | None:
    return (
        None
        if text is None
        else unescape(
            _DECIMAL_REFERENCE_PATTERN.sub(r"&#\1", text.decode(errors="replace"))
        )
    )


def extract_declared_language(html: Column) -> Column:
    """Return the language code, without region, from the root element or else a ``meta`` element; null if absent."""
    return F.lower(
        F.coalesce(
            _extract_first_group(html, _ROOT_LANGUAGE_PATTERN),
            _extract_first_group(html, _META_LANGUAGE_PATTERN),
        )
    )


def extract_host(url: Column) -> Column:
    """Return the lowercase host of a URL, or null if it has none."""
    return F.lower(
        F.rtrim(_extract_first_group(F.trim(url), _HOST_PATTERN), F.lit("."))
    )


def extract_domain(host: Column) -> Column:
    """Return the registered domain of a host, or null if the host has no dot."""
    return _extract_first_group(host, _DOMAIN_PATTERN)


def extract_tld(host: Column) -> Column:
    """Return the top-level domain of a host, or null if the host has no dot."""
    return _extract_first_group(host, r"\.([^.]+)$")
