"""Jobs against their DuckDB restatements over the sf0.01 tables."""

import glob
import math
import os
from collections import Counter

import duckdb
import pytest

from formlake.plans import analysis, core
from formlake.plans import reference_sql as ref

CASES = [
    (core.answers_fact, ref.ANSWERS_FACT_SQL),
    (core.submissions_fact, ref.SUBMISSIONS_FACT_SQL),
    (core.parse_metadata, ref.PARSE_METADATA_SQL),
    (core.questions_dim, ref.QUESTIONS_DIM_SQL),
    (core.question_label_map, ref.QUESTION_LABEL_MAP_SQL),
    (core.question_choices, ref.QUESTION_CHOICES_SQL),
    (core.daily_window, ref.DAILY_WINDOW_SQL),
    (analysis.late_arrivals, ref.LATE_ARRIVALS_SQL),
    (analysis.duplicate_responses, ref.DUPLICATE_RESPONSES_SQL),
    (analysis.responses_without_answers, ref.RESPONSES_WITHOUT_ANSWERS_SQL),
    (analysis.orphan_answer_refs, ref.ORPHAN_ANSWER_REFS_SQL),
    (analysis.daily_leads_by_campaign, ref.DAILY_LEADS_BY_CAMPAIGN_SQL),
    (analysis.failed_page_fetches, ref.FAILED_PAGE_FETCHES_SQL),
    (analysis.shared_ref_catalog, ref.SHARED_REF_CATALOG_SQL),
    (analysis.completion_time_by_form, ref.COMPLETION_TIME_BY_FORM_SQL),
]


def norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


@pytest.fixture(scope="module")
def duck(data_root):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_root, "sf0.01", "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, duck, job, sql):
    df = job(spark, os.path.join(data_root, "sf0.01"))
    cols = df.columns
    got = Counter(tuple(norm(r[c]) for c in cols) for r in df.collect())
    rel = duck.sql(sql)
    idx = [rel.columns.index(c) for c in cols]
    want = Counter(tuple(norm(r[i]) for i in idx) for r in rel.fetchall())
    assert got == want
