"""Text rules as native column expressions (no Python UDFs)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's notion of white space: Unicode White_Space plus the four
# information separators U+001C..U+001F.
_BLANK = r"(?U)^[\s\x{1c}-\x{1f}]*$"


def is_blank(s: Column) -> Column:
    """True for NULL, empty or all-white-space text."""
    return s.isNull() | s.rlike(_BLANK)


def clean_json_text(s: Column) -> Column:
    """NULL for blank text; otherwise the text with every leading and trailing
    double quote removed (white space is kept)."""
    return F.when(~is_blank(s), F.btrim(s, F.lit('"')))


def collapse_doubled_quotes(s: Column) -> Column:
    """Replace each pair of double quotes by one."""
    return F.replace(s, F.lit('""'), F.lit('"'))


# Short labels for question titles. The lower-cased title is tested by plain
# substring; the first rule whose keywords all match wins. Each rule is
# (any of these keywords, and also this keyword or None, label).
TITLE_RULES: Sequence[tuple[Sequence[str], str | None, str]] = (
    (("name",), None, "name"),
    (("email",), None, "email"),
    (("phone",), None, "phone"),
    (("citizen", "resident"), None, "is_us_citizen"),
    (("region",), None, "region"),
    (("state",), None, "state"),
    (("province", "territory"), None, "province"),
    (("country",), "other", "country_other"),
    (("country",), None, "country"),
    (("city",), None, "city"),
    (("location",), None, "location"),
    (("career", "education"), None, "career_status"),
    (("employment",), None, "employment_status"),
    (("income",), None, "annual_income"),
    (("funding",), None, "available_funding"),
    (("refer",), None, "is_referred"),
    (("congrat",), None, "congratulations"),
)


def short_question_title(title: Column, rules=TITLE_RULES) -> Column:
    """Classify a question title by ordered keyword rules.

    NULL stays NULL; a title matching no rule is returned unchanged.
    Misfires are kept on purpose ("United States" contains "state").
    """
    lowered = F.lower(title)
    result = None
    for any_of, also, label in rules:
        cond = None
        for word in any_of:
            hit = lowered.contains(word)
            cond = hit if cond is None else (cond | hit)
        if also is not None:
            cond = cond & lowered.contains(also)
        result = F.when(cond, F.lit(label)) if result is None else result.when(cond, F.lit(label))
    return result.otherwise(title)


def title_case_city(city: Column) -> Column:
    """Lower-case, then upper-case the first letter and each letter after a space."""
    return F.initcap(city)


def strip_phone_prefix(phone: Column, plus_only: bool = False) -> Column:
    """Drop the first character of a phone number, whatever it is.

    With ``plus_only`` only a leading ``+`` is removed.
    """
    if plus_only:
        return F.regexp_replace(phone, r"^\+", "")
    return F.substring(phone, 2, 2147483647)


def normalize_email(email: Column) -> Column:
    """Trim surrounding white space and lower-case; empty becomes NULL."""
    trimmed = F.lower(F.regexp_replace(email, r"(?U)^\s+|\s+$", ""))
    return F.when(trimmed != "", trimmed)


def phone_digits(phone: Column) -> Column:
    """Only the ASCII digits of a phone number, in order; none becomes NULL."""
    digits = F.regexp_replace(phone, r"[^0-9]", "")
    return F.when(digits != "", digits)


def email_domain(email: Column) -> Column:
    """Text after the last ``@``, trimmed and lower-cased; NULL when absent or empty."""
    at = F.locate("@", F.reverse(email))
    domain = F.lower(F.regexp_replace(F.substring_index(email, "@", -1), r"(?U)^\s+|\s+$", ""))
    return F.when((at > 0) & (domain != ""), domain)


_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_income(text: Column) -> Column:
    """Income text read as a finite double after trimming white space; NULL otherwise."""
    trimmed = F.regexp_replace(text, r"(?U)^\s+|\s+$", "")
    value = F.when(trimmed.rlike(_NUMBER), trimmed.try_cast("double"))
    return F.when(F.abs(value) < float("inf"), value)
