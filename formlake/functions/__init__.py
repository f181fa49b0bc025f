"""Column expressions used by the operators; all are Spark built-ins."""

from formlake.functions.jsontext import (
    answer_value,
    computed_score,
    hidden_source,
    metadata_is_unparseable,
    parse_answers,
    parse_form_payload,
    parse_metadata,
    parse_page_payload,
    parse_question_properties,
    parse_scored_items,
    payload_is_object,
)
from formlake.functions.text import (
    TITLE_RULES,
    clean_json_text,
    collapse_doubled_quotes,
    email_domain,
    is_blank,
    normalize_email,
    parse_income,
    phone_digits,
    short_question_title,
    strip_phone_prefix,
    title_case_city,
)
from formlake.functions.times import (
    format_ingest_timestamp,
    parse_event_timestamp,
    parse_ingest_timestamp,
    utc_date,
)
from formlake.functions.urls import (
    ATTRIBUTION_PARAMS,
    form_id_from_referer,
    query_param,
    url_attribution,
    url_host,
)

__all__ = [
    "ATTRIBUTION_PARAMS", "TITLE_RULES", "answer_value", "clean_json_text",
    "collapse_doubled_quotes", "computed_score", "email_domain", "form_id_from_referer",
    "format_ingest_timestamp", "hidden_source", "is_blank", "metadata_is_unparseable",
    "normalize_email", "parse_answers", "parse_event_timestamp", "parse_form_payload",
    "parse_income", "parse_ingest_timestamp", "parse_metadata", "parse_page_payload",
    "parse_question_properties", "parse_scored_items", "payload_is_object", "phone_digits", "query_param",
    "short_question_title", "strip_phone_prefix", "title_case_city", "url_attribution",
    "url_host", "utc_date",
]
