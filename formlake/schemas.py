"""Declared schemas of every table and nested JSON document, as Spark DDL."""

BRONZE_RESPONSES = (
    "landing_id STRING, landed_at STRING, submitted_at STRING, "
    "ingested_at STRING, metadata STRING, answers STRING"
)
BRONZE_RESPONSE_COLUMNS = [
    "landing_id", "landed_at", "submitted_at", "ingested_at", "metadata", "answers",
]

BRONZE_QUESTIONS = (
    "question_id STRING, question_title STRING, question_ref STRING, "
    "question_properties STRING, question_required STRING, question_type STRING"
)
BRONZE_QUESTION_COLUMNS = [
    "question_id", "question_title", "question_ref",
    "question_properties", "question_required", "question_type",
]

FORM_DEFINITIONS = "form_id STRING, version INT, fetched_at TIMESTAMP, payload STRING"

FORM_PAGES = (
    "page_id BIGINT, form_id STRING, window_since STRING, window_until STRING, "
    "fetched_at TIMESTAMP, http_status INT, payload STRING"
)

SCORED_PAGES = "page_id BIGINT, form_id STRING, fetched_at TIMESTAMP, http_status INT, payload STRING"

TABLE_SCHEMAS = {
    "bronze_responses": BRONZE_RESPONSES,
    "bronze_questions": BRONZE_QUESTIONS,
    "form_definitions": FORM_DEFINITIONS,
    "form_pages": FORM_PAGES,
    "page_exports": BRONZE_RESPONSES,
    "scored_pages": SCORED_PAGES,
}

# One answer object of a response. Unknown payload keys (multi-select
# "choices", "url") are not declared, so they give no value.
ANSWER = (
    "STRUCT<field:STRUCT<id:STRING,type:STRING,ref:STRING>,type:STRING,"
    "text:STRING,email:STRING,number:DOUBLE,boolean:BOOLEAN,date:STRING,"
    "choice:STRUCT<label:STRING,other:STRING>,phone_number:STRING,file_url:STRING>"
)
ANSWERS = f"ARRAY<{ANSWER}>"

# Labels picked in multi-select answers, which have no single value.
MULTI_SELECT_ANSWERS = "ARRAY<STRUCT<choices:STRUCT<labels:ARRAY<STRING>>>>"

METADATA_FIELDS = ["user_agent", "platform", "referer", "network_id", "browser"]
METADATA = ", ".join(f"{name} STRING" for name in METADATA_FIELDS)
CORRUPT = "_corrupt_record"
METADATA_CHECKED = f"{METADATA}, {CORRUPT} STRING"

QUESTION_PROPERTIES = (
    "description STRING, choices ARRAY<STRUCT<id:STRING,ref:STRING,label:STRING>>"
)

# A landed responses page; nested objects are kept as JSON text.
PAGE_PAYLOAD = (
    "items ARRAY<STRUCT<landing_id:STRING,landed_at:STRING,submitted_at:STRING,"
    "metadata:STRING,answers:STRING>>, code STRING"
)

# What a form computes for a response, and where its respondent came from.
# Objects are kept as JSON text, so an unusual one can't spoil its neighbours.
SCORED_ITEMS = "items ARRAY<STRUCT<landing_id:STRING,hidden:STRING,calculated:STRING>>"

# What a reply says about its own completeness.
PAGE_TOTALS = "total_items DOUBLE, items ARRAY<STRUCT<landing_id:STRING>>"

# A landed form definition; only top-level fields are read.
FORM_FIELD = (
    "STRUCT<id:STRING,title:STRING,ref:STRING,type:STRING,properties:STRING,"
    "validations:STRUCT<required:BOOLEAN>>"
)
FORM_PAYLOAD = f"id STRING, fields ARRAY<{FORM_FIELD}>"

ANSWERS_FACT = (
    "landing_id STRING, question_id STRING, question_ref STRING, "
    "answer_type STRING, answer_value STRING, answer_pos INT"
)
SUBMISSIONS_FACT = (
    "landing_id STRING, landed_at_ts TIMESTAMP, submitted_at_ts TIMESTAMP, ingested_at_ts TIMESTAMP, "
    "typeform_source STRING, utm_source STRING, utm_medium STRING, utm_campaign STRING"
)
SUBMISSION_COLUMNS = [
    "landed_at_ts", "submitted_at_ts", "ingested_at_ts",
    "typeform_source", "utm_source", "utm_medium", "utm_campaign",
]
ATTRIBUTION_COLUMNS = ["typeform_source", "utm_source", "utm_medium", "utm_campaign"]
QUESTION_DIM_COLUMNS = [
    "question_id", "question_ref", "question_title", "question_required",
    "question_type", "question_description", "question_title_short",
]

# Gold column names that answered questions may never take.
GOLD_RESERVED = ["landing_id", *SUBMISSION_COLUMNS, "country_final"]
# Labels gold needs even when nobody answered such a question.
GOLD_REQUIRED_LABELS = ["name", "country", "country_other", "region", "city", "phone", "email"]
