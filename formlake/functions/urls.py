"""Campaign attribution and form identity read from referrer URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Output column -> query parameter name, matched exactly (case-sensitive).
ATTRIBUTION_PARAMS = {
    "typeform_source": "typeform-source",
    "utm_source": "utm_source",
    "utm_medium": "utm_medium",
    "utm_campaign": "utm_campaign",
}


def query_param(url: Column, key: str) -> Column:
    """Raw, undecoded value of the first ``key`` parameter of the URL's query.

    NULL when the URL is NULL, not a valid URI, has no query or lacks the key;
    the empty string when the key is present with no value. A fragment never
    counts as query.
    """
    return F.try_parse_url(url, F.lit("QUERY"), F.lit(key))


def decode_param(value: Column) -> Column:
    """URL-decoded text; NULL for a malformed escape or bytes that aren't UTF-8.

    The decoder turns invalid bytes into U+FFFD, so more of them come out than
    went in.
    """
    decoded = F.try_url_decode(value)
    given = F.regexp_count(value, F.lit("(?i)\ufffd|%EF%BF%BD"))
    valid = ~value.rlike("%(?![0-9A-Fa-f]{2})") & (F.regexp_count(decoded, F.lit("\ufffd")) == given)
    return F.when(valid, decoded)


def url_attribution(url: Column, decode: bool = False) -> list[Column]:
    """The four attribution columns of a referrer, optionally URL-decoded."""
    cols = []
    for name, key in ATTRIBUTION_PARAMS.items():
        value = query_param(url, key)
        if decode:
            value = decode_param(value)
        cols.append(value.alias(name))
    return cols


def url_host(url: Column) -> Column:
    """Lower-cased host of a URL; NULL when it is not a valid URI."""
    return F.lower(F.try_parse_url(url, F.lit("HOST")))


def form_id_from_referer(url: Column) -> Column:
    """Form id: the path segment after ``/to/``, up to the next ``/``, ``?``, ``#`` or the end."""
    found = F.regexp_extract(url, r"/to/([^/?#]*)", 1)
    return F.when(url.rlike(r"/to/[^/?#]"), found)
