"""Timestamp parsing that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-ddTHH:mm:ss, an optional fraction of 1 to 6 digits, then Z or +HH:MM.
_EVENT_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$"
_EVENT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"
# Export batch times: yyyy-MM-dd HH:mm:ss, always UTC.
_INGEST_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
_INGEST_FORMAT = "yyyy-MM-dd HH:mm:ssXXX"


def parse_event_timestamp(text: Column) -> Column:
    """ISO-8601 instant with a zone (``Z`` or an offset) -> TIMESTAMP; else NULL."""
    return F.when(text.rlike(_EVENT_SHAPE), F.try_to_timestamp(text, F.lit(_EVENT_FORMAT)))


def parse_ingest_timestamp(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` read as UTC -> TIMESTAMP; else NULL."""
    return F.when(
        text.rlike(_INGEST_SHAPE),
        F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(_INGEST_FORMAT)),
    )


def format_ingest_timestamp(ts: Column) -> Column:
    """TIMESTAMP -> ``yyyy-MM-dd HH:mm:ss`` text (session time zone, pinned to UTC)."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in the session time zone (pinned to UTC)."""
    return F.to_date(ts)
