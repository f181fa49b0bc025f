"""DuckDB SQL stating what several jobs return, computed straight from the
landed tables (registered as views under their table names).

These are independent restatements used to test the Spark jobs: DuckDB parses
the same JSON, times and URLs with its own functions. Fragments are composed
at import; each ``*_SQL`` constant is one complete query.
"""

from __future__ import annotations

# Unicode white space plus U+001C..U+001F (what counts as blank text).
_WS = r"[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_EVENT_RE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$"
_INGEST_RE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def _event_ts(c: str) -> str:
    return (f"CASE WHEN regexp_matches({c}, '{_EVENT_RE}') "
            f"THEN TRY_CAST({c} AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END")


def _ingest_ts(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, '{_INGEST_RE}') THEN TRY_CAST({c} AS TIMESTAMP) END"


def _java_double(x: str) -> str:
    """A double as Java prints it: plain between 1e-3 and 1e7, else d.dddE±n."""
    m = f"({x} / pow(10, floor(log10(abs({x})))))"
    plain = f"CASE WHEN {x} = trunc({x}) THEN printf('%.1f', {x}) ELSE CAST({x} AS VARCHAR) END"
    mant = f"CASE WHEN {m} = trunc({m}) THEN printf('%.1f', {m}) ELSE CAST({m} AS VARCHAR) END"
    sci = f"({mant}) || 'E' || CAST(CAST(floor(log10(abs({x}))) AS BIGINT) AS VARCHAR)"
    return (f"CASE WHEN {x} IS NULL THEN NULL WHEN {x} = 0 THEN '0.0' "
            f"WHEN abs({x}) >= 1e-3 AND abs({x}) < 1e7 THEN {plain} ELSE {sci} END")


def _is_doc(c: str) -> str:
    return f"(json_valid({c}) AND json_type(CAST({c} AS JSON)) IN ('ARRAY', 'OBJECT'))"


# Metadata as JSON: JSON text as is; a printed dict of plain strings with its
# single quotes turned into double quotes; anything else NULL.
_META_JSON = (
    "CASE WHEN metadata IS NULL THEN NULL "
    "WHEN json_valid(metadata) THEN CASE WHEN json_type(CAST(metadata AS JSON)) = 'OBJECT' THEN metadata END "
    "WHEN metadata LIKE '{''%' AND NOT regexp_matches(metadata, ':\\s*(None|True|False)\\s*[,}]') "
    "AND json_valid(replace(metadata, '''', '\"')) THEN replace(metadata, '''', '\"') END"
)

# Query parameter of a referer, raw; NULL when the URL holds characters a URI
# may not contain, or the key is absent.
_URI_OK = r"^[A-Za-z][A-Za-z0-9+.-]*:[^\s\"<>\\^`{|}]*$"


def _param(url: str, key: str) -> str:
    query = (f"CASE WHEN strpos({url}, '?') > 0 THEN "
             f"split_part(substr({url}, strpos({url}, '?') + 1), '#', 1) END")
    pattern = f"(^|&){key}=([^&]*)"
    return (f"CASE WHEN regexp_matches({url}, '{_URI_OK}') "
            f"AND strpos(split_part({url}, '#', 1), '?') > 0 "
            f"AND regexp_matches({query}, '{pattern}') "
            f"THEN regexp_extract({query}, '{pattern}', 2) END")


_STRIPPED = (f"CASE WHEN answers IS NULL OR regexp_matches(answers, '^{_WS}*$') THEN NULL "
             "ELSE trim(answers, '\"') END")

ANSWERS_FACT_SQL = f"""
WITH src AS (
  SELECT landing_id, {_STRIPPED} AS s FROM bronze_responses
), docs AS (
  SELECT landing_id,
    CASE WHEN {_is_doc('s')} THEN s
         WHEN {_is_doc("replace(s, '\"\"', '\"')")} THEN replace(s, '""', '"') END AS d
  FROM src
), arrays AS (
  SELECT landing_id,
    CASE WHEN json_type(CAST(d AS JSON)) = 'OBJECT' THEN '[' || d || ']' ELSE d END AS d
  FROM docs WHERE d IS NOT NULL
), items AS (
  SELECT landing_id, UNNEST(CAST(CAST(d AS JSON) AS JSON[])) AS a,
         UNNEST(range(CAST(json_array_length(CAST(d AS JSON)) AS BIGINT))) AS pos
  FROM arrays
), typed AS (
  SELECT landing_id, pos, a,
    CASE WHEN json_type(a, '$.number') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
         THEN CAST(json_extract(a, '$.number') AS DOUBLE) END AS num,
    CASE WHEN json_type(a, '$.boolean') = 'BOOLEAN'
         THEN CAST(CAST(json_extract(a, '$.boolean') AS BOOLEAN) AS VARCHAR) END AS bool
  FROM items
)
SELECT landing_id,
  json_extract_string(a, '$.field.id') AS question_id,
  json_extract_string(a, '$.field.ref') AS question_ref,
  json_extract_string(a, '$.type') AS answer_type,
  coalesce(json_extract_string(a, '$.text'), json_extract_string(a, '$.email'),
           {_java_double('num')}, bool,
           json_extract_string(a, '$.date'), json_extract_string(a, '$.phone_number'),
           json_extract_string(a, '$.file_url'), json_extract_string(a, '$.choice.label'),
           json_extract_string(a, '$.choice.other')) AS answer_value,
  CAST(pos AS INTEGER) AS answer_pos
FROM typed
"""

SUBMISSIONS_FACT_SQL = f"""
WITH m AS (
  SELECT *, json_extract_string({_META_JSON}, '$.referer') AS referer FROM bronze_responses
)
SELECT landing_id,
  {_event_ts('landed_at')} AS landed_at_ts,
  {_event_ts('submitted_at')} AS submitted_at_ts,
  {_ingest_ts('ingested_at')} AS ingested_at_ts,
  {_param('referer', 'typeform-source')} AS typeform_source,
  {_param('referer', 'utm_source')} AS utm_source,
  {_param('referer', 'utm_medium')} AS utm_medium,
  {_param('referer', 'utm_campaign')} AS utm_campaign
FROM m
"""

PARSE_METADATA_SQL = f"""
WITH m AS (SELECT landing_id, {_META_JSON} AS j FROM bronze_responses)
SELECT landing_id,
  json_extract_string(j, '$.user_agent') AS user_agent,
  json_extract_string(j, '$.platform') AS platform,
  json_extract_string(j, '$.referer') AS referer,
  json_extract_string(j, '$.network_id') AS network_id,
  json_extract_string(j, '$.browser') AS browser
FROM m
"""

# Title rules in order: (condition on the lower-cased title, label).
_TITLE_RULES_SQL = [
    ("t LIKE '%name%'", "name"),
    ("t LIKE '%email%'", "email"),
    ("t LIKE '%phone%'", "phone"),
    ("t LIKE '%citizen%' OR t LIKE '%resident%'", "is_us_citizen"),
    ("t LIKE '%region%'", "region"),
    ("t LIKE '%state%'", "state"),
    ("t LIKE '%province%' OR t LIKE '%territory%'", "province"),
    ("t LIKE '%country%' AND t LIKE '%other%'", "country_other"),
    ("t LIKE '%country%'", "country"),
    ("t LIKE '%city%'", "city"),
    ("t LIKE '%location%'", "location"),
    ("t LIKE '%career%' OR t LIKE '%education%'", "career_status"),
    ("t LIKE '%employment%'", "employment_status"),
    ("t LIKE '%income%'", "annual_income"),
    ("t LIKE '%funding%'", "available_funding"),
    ("t LIKE '%refer%'", "is_referred"),
    ("t LIKE '%congrat%'", "congratulations"),
]
_SHORT_TITLE = ("CASE WHEN question_title IS NULL THEN NULL "
                + " ".join(f"WHEN {cond} THEN '{label}'" for cond, label in _TITLE_RULES_SQL)
                + " ELSE question_title END")

QUESTIONS_DIM_SQL = f"""
WITH q AS (SELECT *, lower(question_title) AS t FROM bronze_questions)
SELECT question_id, question_ref, question_title, question_required, question_type,
  CASE WHEN json_valid(question_properties)
        AND json_type(CAST(question_properties AS JSON)) = 'OBJECT'
       THEN json_extract_string(question_properties, '$.description') END AS question_description,
  {_SHORT_TITLE} AS question_title_short
FROM q
"""

QUESTION_LABEL_MAP_SQL = f"""
WITH d AS ({QUESTIONS_DIM_SQL}),
c AS (
  SELECT question_ref, question_title_short AS l, count(*) AS n FROM d
  WHERE question_ref IS NOT NULL GROUP BY ALL
)
SELECT question_ref,
  arg_min(l, (-n, l)) FILTER (WHERE l IS NOT NULL) AS label,
  count(l) AS distinct_labels
FROM c GROUP BY question_ref
"""

QUESTION_CHOICES_SQL = """
WITH q AS (
  SELECT question_id, question_ref, CAST(question_properties AS JSON) AS p FROM bronze_questions
  WHERE json_valid(question_properties) AND json_type(CAST(question_properties AS JSON)) = 'OBJECT'
    AND json_type(CAST(question_properties AS JSON), '$.choices') = 'ARRAY'
), c AS (
  SELECT question_id, question_ref, UNNEST(CAST(json_extract(p, '$.choices') AS JSON[])) AS c,
         UNNEST(range(CAST(json_array_length(json_extract(p, '$.choices')) AS BIGINT))) AS pos
  FROM q
)
SELECT question_id, question_ref, CAST(pos AS INTEGER) AS choice_pos,
  json_extract_string(c, '$.id') AS choice_id, json_extract_string(c, '$.ref') AS choice_ref,
  json_extract_string(c, '$.label') AS choice_label
FROM c
"""

DAILY_WINDOW_SQL = f"""
SELECT * FROM bronze_responses
WHERE {_event_ts('submitted_at')} >= TIMESTAMP '2025-03-23 00:00:00'
  AND {_event_ts('submitted_at')} < TIMESTAMP '2025-03-24 00:00:00'
"""

LATE_ARRIVALS_SQL = f"""
WITH s AS ({SUBMISSIONS_FACT_SQL})
SELECT landing_id, submitted_at_ts, ingested_at_ts,
  CAST(date_diff('day', CAST(submitted_at_ts AS DATE), CAST(ingested_at_ts AS DATE)) AS INTEGER) AS days_late
FROM s
WHERE date_diff('day', CAST(submitted_at_ts AS DATE), CAST(ingested_at_ts AS DATE)) >= 2
"""

DUPLICATE_RESPONSES_SQL = f"""
WITH b AS (SELECT *, {_ingest_ts('ingested_at')} AS ts FROM bronze_responses WHERE landing_id IS NOT NULL)
SELECT landing_id, count(*) AS copies,
  count(DISTINCT (landing_id, landed_at, submitted_at, ingested_at, metadata, answers)) AS distinct_rows,
  min(ts) AS first_ingested, max(ts) AS last_ingested,
  count(DISTINCT (landed_at, submitted_at, metadata, answers)) > 1 AS content_differs
FROM b GROUP BY landing_id HAVING count(*) >= 2
"""

RESPONSES_WITHOUT_ANSWERS_SQL = f"""
WITH s AS ({SUBMISSIONS_FACT_SQL}), a AS ({ANSWERS_FACT_SQL})
SELECT landing_id, count(*) AS submissions, max(submitted_at_ts) AS latest_submitted_at_ts
FROM s WHERE landing_id IS NOT NULL
  AND landing_id NOT IN (SELECT landing_id FROM a WHERE landing_id IS NOT NULL)
GROUP BY landing_id
"""

ORPHAN_ANSWER_REFS_SQL = f"""
WITH a AS ({ANSWERS_FACT_SQL})
SELECT question_ref, count(*) AS answer_rows, count(DISTINCT landing_id) AS responses,
  min(question_id) AS example_question_id
FROM a WHERE question_ref IS NOT NULL
  AND question_ref NOT IN (SELECT question_ref FROM bronze_questions WHERE question_ref IS NOT NULL)
GROUP BY question_ref
"""

DAILY_LEADS_BY_CAMPAIGN_SQL = f"""
WITH s AS ({SUBMISSIONS_FACT_SQL})
SELECT CAST(submitted_at_ts AS DATE) AS submit_date, utm_source, utm_campaign,
  count(DISTINCT landing_id) AS responses
FROM s WHERE landing_id IS NOT NULL AND submitted_at_ts IS NOT NULL
GROUP BY ALL
"""

FAILED_PAGE_FETCHES_SQL = """
WITH p AS (
  SELECT *, json_valid(payload) AND json_type(CAST(payload AS JSON)) = 'OBJECT' AS is_object
  FROM form_pages
)
SELECT page_id, form_id, http_status,
  CASE WHEN http_status <> 200 THEN 'http_error' WHEN NOT is_object THEN 'unparseable'
       ELSE 'no_items' END AS reason,
  CASE WHEN is_object THEN json_extract_string(payload, '$.code') END AS code
FROM p
WHERE NOT is_object OR json_type(CAST(payload AS JSON), '$.items') IS DISTINCT FROM 'ARRAY'
   OR json_array_length(CAST(payload AS JSON), '$.items') = 0
"""

LATEST_PER_FORM_SQL = """
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY form_id
                                 ORDER BY version DESC NULLS LAST, fetched_at DESC, payload DESC) AS rn
    FROM form_definitions
    WHERE json_valid(payload) AND json_type(CAST(payload AS JSON)) = 'OBJECT'
      AND json_type(CAST(payload AS JSON), '$.fields') = 'ARRAY'
  ) WHERE rn = 1
"""

_FIELD_ROWS = f"""
  SELECT form_id, UNNEST(CAST(json_extract(CAST(payload AS JSON), '$.fields') AS JSON[])) AS f
  FROM ({LATEST_PER_FORM_SQL})
"""

SHARED_REF_CATALOG_SQL = f"""
WITH f AS ({_FIELD_ROWS}),
q AS (
  SELECT form_id, coalesce(json_extract_string(f, '$.ref'), '[]') AS question_ref,
    coalesce(json_extract_string(f, '$.title'), '[]') AS question_title,
    coalesce(json_extract(f, '$.validations.required') = 'true', false) AS req
  FROM f
)
SELECT question_ref, count(DISTINCT form_id) AS forms,
  list_sort(list_distinct(list(question_title))) AS titles,
  count(DISTINCT form_id) FILTER (WHERE req) AS required_in
FROM q GROUP BY question_ref
"""

COMPLETION_TIME_BY_FORM_SQL = f"""
WITH b AS (
  SELECT *, {_ingest_ts('ingested_at')} AS its FROM bronze_responses WHERE landing_id IS NOT NULL
), k AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY landing_id
                                 ORDER BY its DESC NULLS LAST, answers DESC NULLS LAST, landed_at DESC NULLS LAST,
                                          submitted_at DESC NULLS LAST, ingested_at DESC NULLS LAST,
                                          metadata DESC NULLS LAST) AS rn FROM b
  ) WHERE rn = 1
), m AS (
  SELECT *, json_extract_string({_META_JSON}, '$.referer') AS referer FROM k
), v AS (
  SELECT CASE WHEN regexp_matches(referer, '/to/[^/?#]')
              THEN regexp_extract(referer, '/to/([^/?#]*)', 1) END AS form_id,
    (epoch_us({_event_ts('submitted_at')}) - epoch_us({_event_ts('landed_at')})) / 1e6 AS seconds
  FROM m
)
SELECT form_id, count(*) AS responses, quantile_cont(seconds, 0.5) AS median_seconds,
  quantile_disc(seconds, 0.9) AS p90_seconds, avg(seconds) AS mean_seconds
FROM v WHERE seconds IS NOT NULL GROUP BY form_id
"""
