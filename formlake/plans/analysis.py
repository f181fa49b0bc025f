"""Jobs for landing checks, data quality, reports and contact analyses.

Every job takes the session and the folder holding the landed tables and
returns a DataFrame; jobs that own a table write it first and return what
they wrote.
"""

from __future__ import annotations

import functools
import secrets

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formlake import schemas
from formlake.config import output_dir, use_utc
from formlake.operators import anonymous, asked, contacts, fetches, funnel, gold, interests, landing, quality, reports, scoring, similarity
from formlake.plans import common
from formlake.sources import read_table, write_bronze_csv, write_parquet_overwrite


def _pages(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "form_pages")


def _definitions(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "form_definitions")


# Landing -------------------------------------------------------------------

def land_response_pages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Landed pages -> the bronze responses table (headed CSV), plus a side
    table of pages that delivered nothing."""
    out = out or output_dir(spark, root, "landing")
    pages = _pages(spark, root)
    rows = landing.flatten_response_pages(pages)
    staged = f"{out}/response_items"
    write_parquet_overwrite(rows, staged)
    landed = spark.read.parquet(staged)
    write_bronze_csv(landed.select(*schemas.BRONZE_RESPONSE_COLUMNS), f"{out}/bronze/responses")
    write_parquet_overwrite(landing.failed_page_fetches(pages), f"{out}/failed_page_fetches")
    return landed


def land_form_definitions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Current form definitions -> the bronze questions table (headed CSV)."""
    out = out or output_dir(spark, root, "landing")
    rows = landing.land_form_definitions(_definitions(spark, root))
    staged = f"{out}/question_fields"
    write_parquet_overwrite(rows, staged)
    landed = spark.read.parquet(staged)
    write_bronze_csv(landed.select(*schemas.BRONZE_QUESTION_COLUMNS), f"{out}/bronze/questions")
    return landed


def failed_page_fetches(spark: SparkSession, root: str) -> DataFrame:
    return landing.failed_page_fetches(_pages(spark, root))


def page_window_violations(spark: SparkSession, root: str) -> DataFrame:
    return landing.page_window_violations(_pages(spark, root))


def form_version_changes(spark: SparkSession, root: str) -> DataFrame:
    return landing.form_version_changes(_definitions(spark, root))


def shared_ref_catalog(spark: SparkSession, root: str) -> DataFrame:
    return landing.shared_ref_catalog(landing.land_form_definitions(_definitions(spark, root)))


# Data quality ----------------------------------------------------------------

def quarantine_bad_responses(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Bronze rows silver cannot use fully, written to the quarantine table."""
    out = out or output_dir(spark, root, "quality", "quarantine")
    bad = quality.quarantine_bad_responses(common.bronze_responses(spark, root))
    write_parquet_overwrite(bad, out)
    return spark.read.parquet(out)


def quality_by_ingest_day(spark: SparkSession, root: str) -> DataFrame:
    return quality.quality_by_ingest_day(common.bronze_responses(spark, root))


def duplicate_responses(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_responses(common.bronze_responses(spark, root))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_arrivals(common.submissions(spark, root))


def orphan_answer_refs(spark: SparkSession, root: str) -> DataFrame:
    a, _, d = common.silver_tables(spark, root)
    return quality.orphan_answer_refs(a, d)


def responses_without_answers(spark: SparkSession, root: str) -> DataFrame:
    a, s, _ = common.silver_tables(spark, root)
    return quality.responses_without_answers(s, a)


def missing_required_answers(spark: SparkSession, root: str) -> DataFrame:
    questions = landing.land_form_definitions(_definitions(spark, root))
    return quality.missing_required_answers(
        common.bronze_responses(spark, root), common.answers(spark, root), questions
    )


def answer_type_mix(spark: SparkSession, root: str) -> DataFrame:
    a, _, d = common.silver_tables(spark, root)
    return quality.answer_type_mix(a, d)


def question_answer_rate(spark: SparkSession, root: str) -> DataFrame:
    """Answer rate of each (non-statement, non-group) question of every form."""
    from formlake.sources.sizing import broadcast_if_small

    bronze = common.bronze_responses(spark, root)
    forms = quality.response_forms(bronze).checkpoint(eager=True)
    responses = forms.groupBy("form_id").agg(F.count(F.lit(1)).alias("responses"))
    questions = broadcast_if_small(
        landing.land_form_definitions(_definitions(spark, root))
        .where(~F.col("question_type").isin("statement", "group"))
        .select("form_id", "question_ref").distinct()
    )
    answered = common.answers(spark, root).where(
        F.col("answer_value").isNotNull() & (F.col("answer_value") != "")
        & F.col("landing_id").isNotNull()
    ).select("landing_id", "question_ref").distinct()
    hits = answered.join(forms, "landing_id").groupBy("form_id", "question_ref").agg(
        F.count(F.lit(1)).alias("answered")
    )
    out = responses.join(questions, "form_id").join(hits, ["form_id", "question_ref"], "left")
    return out.select(
        "form_id", "question_ref", "responses",
        F.coalesce(F.col("answered"), F.lit(0)).cast("long").alias("answered"),
        (F.coalesce(F.col("answered"), F.lit(0)) / F.col("responses")).alias("answer_rate"),
    )


def choice_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Picks per offered or picked choice label of every choice question."""
    from formlake.operators import silver

    picks = common.answers(spark, root).where(
        (F.col("answer_type") == "choice") & F.col("answer_value").isNotNull()
        & F.col("landing_id").isNotNull() & F.col("question_ref").isNotNull()
    ).groupBy("landing_id", "question_ref").agg(
        F.min(F.struct("answer_pos", "answer_value")).getField("answer_value").alias("label")
    ).groupBy("question_ref", "label").agg(F.count(F.lit(1)).alias("picks"))
    offered = silver.question_choices(common.bronze_questions(spark, root)).select(
        "question_ref", F.col("choice_label").alias("label")
    ).distinct().withColumn("offered", F.lit(True))
    joined = picks.join(offered, ["question_ref", "label"], "full_outer").select(
        "question_ref", "label",
        F.coalesce(F.col("picks"), F.lit(0)).cast("long").alias("picks"),
        F.coalesce(F.col("offered"), F.lit(False)).alias("offered"),
    )
    total = F.sum("picks").over(Window.partitionBy("question_ref"))
    return joined.withColumn("share", F.when(total > 0, F.col("picks") / total).otherwise(F.lit(0.0))) \
        .select("question_ref", "label", "picks", "share", "offered")


# Reports over gold ---------------------------------------------------------------

def leads_by_source(spark: SparkSession, root: str) -> DataFrame:
    return reports.leads_by_source(common.gold_frame(spark, root))


def leads_by_country(spark: SparkSession, root: str) -> DataFrame:
    return reports.leads_by_country(common.gold_frame(spark, root))


def income_bands(spark: SparkSession, root: str) -> DataFrame:
    return reports.income_bands(common.gold_frame(spark, root))


def funding_distribution(spark: SparkSession, root: str) -> DataFrame:
    return reports.funding_distribution(common.gold_frame(spark, root))


def funding_by_source(spark: SparkSession, root: str) -> DataFrame:
    return reports.funding_by_source(common.gold_frame(spark, root))


def source_country_cube(spark: SparkSession, root: str) -> DataFrame:
    return reports.source_country_cube(common.gold_frame(spark, root))


def median_income_by_country(spark: SparkSession, root: str) -> DataFrame:
    return reports.median_income_by_country(common.gold_frame(spark, root))


def income_outliers(spark: SparkSession, root: str) -> DataFrame:
    return reports.income_outliers(common.gold_frame(spark, root))


def email_domain_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.email_domain_counts(common.gold_frame(spark, root))


def daily_leads_by_campaign(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_leads_by_campaign(common.submissions(spark, root))


def approx_top_campaigns(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_top_campaigns(common.submissions(spark, root))


def _kept(spark: SparkSession, root: str) -> DataFrame:
    return quality.kept_submissions(common.bronze_responses(spark, root))


def completion_time_by_form(spark: SparkSession, root: str) -> DataFrame:
    return reports.completion_time_by_form(_kept(spark, root))


def approx_completion_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_completion_quantiles(_kept(spark, root))


def dropoff_by_position(spark: SparkSession, root: str) -> DataFrame:
    return reports.dropoff_by_position(_kept(spark, root))


def device_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return reports.device_breakdown(_kept(spark, root))


def referrer_host_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.referrer_host_counts(_kept(spark, root))


def question_pair_counts(spark: SparkSession, root: str) -> DataFrame:
    from formlake.operators import silver

    kept = quality.kept_exports(common.bronze_responses(spark, root))
    return contacts.question_pair_counts(silver.answers_fact(kept))


# Contacts --------------------------------------------------------------------------

def first_last_touch(spark: SparkSession, root: str) -> DataFrame:
    return contacts.first_last_touch(common.cleaned_frame(spark, root))


def linear_attribution(spark: SparkSession, root: str) -> DataFrame:
    return contacts.linear_attribution(common.cleaned_frame(spark, root))


def merged_contact_profile(spark: SparkSession, root: str) -> DataFrame:
    return contacts.merged_contact_profile(common.cleaned_frame(spark, root))


def normalized_contact_dedupe(spark: SparkSession, root: str) -> DataFrame:
    return contacts.normalized_contact_dedupe(common.renamed_frame(spark, root))


def weekly_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return contacts.weekly_cohorts(common.cleaned_frame(spark, root))


def sessionize_contacts(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    return contacts.sessionize_contacts(common.cleaned_frame(spark, root), gap_minutes * 60)


def burst_networks(spark: SparkSession, root: str, span_minutes: int = 10, threshold: int = 10) -> DataFrame:
    from formlake.operators import silver

    bronze = common.bronze_responses(spark, root)
    meta = bronze.select(
        "landing_id",
        silver.submission_columns()[2],
        F.from_json("metadata", schemas.METADATA)["network_id"].alias("network_id"),
    )
    return contacts.burst_networks(meta, span_minutes * 60, threshold)


def contact_identity_components(spark: SparkSession, root: str) -> DataFrame:
    return contacts.contact_identity_components(common.renamed_frame(spark, root))


def approx_distinct_leads(spark: SparkSession, root: str) -> DataFrame:
    return contacts.approx_distinct_leads(common.renamed_frame(spark, root))


# Similarity, scoring and learned groupings -------------------------------------------

def near_duplicate_leads(spark: SparkSession, root: str) -> DataFrame:
    return similarity.near_duplicate_leads(common.gold_frame(spark, root))


def spam_response_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Spam, test and bot score of every response's kept export."""
    bursts = burst_networks(spark, root).checkpoint(eager=True)
    return scoring.spam_response_scoring(_kept(spark, root), common.renamed_frame(spark, root), bursts)


def lead_segments(spark: SparkSession, root: str, k: int = 6) -> DataFrame:
    gold = common.gold_frame(spark, root).checkpoint(eager=True)
    return scoring.lead_segments(gold, k)


def free_text_topics(spark: SparkSession, root: str, k: int = 8) -> DataFrame:
    """Topics of long-text answers and free "other" choice texts."""
    from formlake import functions as fx

    kept = quality.kept_exports(common.bronze_responses(spark, root))
    items = kept.select(F.explode(fx.parse_answers(F.col("answers"))).alias("a"))
    texts = items.select(
        F.when(F.col("a.field.type") == "long_text", F.col("a.text")).alias("long"),
        F.col("a.choice.other").alias("other"),
    ).select(F.explode(F.array_compact(F.array("long", "other"))).alias("text")).checkpoint(eager=True)
    return scoring.free_text_topics(texts, k)


# Forms over time -----------------------------------------------------------------------

def answers_as_asked(spark: SparkSession, root: str) -> DataFrame:
    """Each answer with its question as the respondent saw it."""
    return asked.answers_as_asked(common.bronze_responses(spark, root), _definitions(spark, root))


def form_version_performance(spark: SparkSession, root: str) -> DataFrame:
    """Completion of each form version, to see whether an edit helped."""
    return asked.form_version_performance(_responses(spark, root), common.answers(spark, root), _definitions(spark, root))


def service_interest_sets(spark: SparkSession, root: str) -> DataFrame:
    """Services that leads choose together."""
    return interests.service_interest_sets(common.bronze_responses(spark, root))


def score_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Scores that forms computed, per form and lead source."""
    use_utc(spark)
    return interests.score_distribution(read_table(spark, root, "scored_pages"))


def predict_lead_score(spark: SparkSession, root: str) -> DataFrame:
    """An estimated score for every response, also for those without one."""
    use_utc(spark)
    return interests.predict_lead_score(read_table(spark, root, "scored_pages"))


def lead_demographics(spark: SparkSession, root: str) -> DataFrame:
    """People per answer to choice and yes/no questions, over all forms."""
    answers, _, dim = common.silver_tables(spark, root)
    names = gold.gold_column_names(answers, gold.question_label_map(dim))
    return interests.lead_demographics(answers, names, contact_identity_components(spark, root), _responses(spark, root))


@functools.cache
def _passing_secret() -> str:
    return secrets.token_hex(32)


def anonymous_lead_extract(spark: SparkSession, root: str, secret: str | None = None, k: int = 5) -> DataFrame:
    """Leads without personal data, at least ``k`` of them alike.

    Give a ``secret`` to get the same lead keys in later extracts. Without one they
    hold for this process only. It becomes part of the query's plan, so keep event logs private.
    """
    return anonymous.anonymous_lead_extract(common.gold_frame(spark, root), secret or _passing_secret(), k)


def _responses(spark: SparkSession, root: str) -> DataFrame:
    return funnel.distinct_responses(common.bronze_responses(spark, root))


def lead_funnel_by_form(spark: SparkSession, root: str) -> DataFrame:
    """Where responses are lost between landing and gold, per form and day."""
    questions = landing.land_form_definitions(_definitions(spark, root))
    return funnel.lead_funnel_by_form(_responses(spark, root), common.answers(spark, root), questions, common.gold_frame(spark, root))


def lead_volume_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Days with unusually few or many responses of a form."""
    return funnel.lead_volume_anomalies(_responses(spark, root))


def lead_journeys(spark: SparkSession, root: str) -> DataFrame:
    """Which form people submit after which."""
    return funnel.lead_journeys(_responses(spark, root), contact_identity_components(spark, root))


# Completeness of fetches -----------------------------------------------------------------

def page_item_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Fetched page items that exports miss or repeat, and exports never fetched."""
    return fetches.page_item_reconciliation(_pages(spark, root), read_table(spark, root, "page_exports"))


def windows_to_refetch(spark: SparkSession, root: str) -> DataFrame:
    """Day windows without a complete fetch."""
    return fetches.windows_to_refetch(_pages(spark, root))


def recover_lost_responses(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Exports completed with the fetched responses they missed, written as the
    bronze responses table (headed CSV)."""
    out = out or output_dir(spark, root, "recovered")
    pages = _pages(spark, root)
    staged = f"{out}/responses"
    write_parquet_overwrite(fetches.recover_lost_responses(pages, read_table(spark, root, "page_exports")), staged)
    completed = spark.read.parquet(staged)
    write_bronze_csv(completed.select(*schemas.BRONZE_RESPONSE_COLUMNS), f"{out}/bronze/responses")
    return completed
