"""Gold kept current from day to day by recomputing only the contacts that a
day's responses touch.

Three tables are carried on, and become current together:

* ``counts``: answers per question and day, from which columns are named;
* ``index``: one slim row per response with its contact and times;
* ``leads``: the response that gold keeps of each contact, its answers as a map
  from question to value. A new question so needs no rewrite of older rows, and
  a column that changes its name is renamed in all of them.

A response exported again may by then name another contact. Its former contact
then falls back to its next newest response, which the index finds.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formlake import functions as fx
from formlake import schemas
from formlake.config import history_dir, use_utc
from formlake.operators import gold, silver
from formlake.operators.contact_index import ID, newest_of_contacts, replace_responses, response_index, rows_within, rows_without
from formlake.plans import common
from formlake.plans.history import NO_DAY, VersionedTable, ingest_days
from formlake.sources.staging import stage

#: Days applied by one commit when a refresh catches up on many.
DAYS_AT_ONCE = 92


def _parsed(bronze: DataFrame) -> DataFrame:
    """Bronze rows as submissions with their answers ``given`` (ref, position and
    value), stored so that their text is parsed only once."""
    given = F.transform(fx.parse_answers(F.col("answers")), lambda a, i: F.struct(
        a["field"]["ref"].alias("question_ref"), i.alias("answer_pos"), fx.answer_value(a).alias("answer_value")))
    return stage(bronze.select(*silver.submission_columns(), "_day", given.alias("given")), "parsed-responses")


def _leads(rows: DataFrame, wanted: DataFrame, plan: list[tuple[str, str]]) -> DataFrame:
    """Gold's rows of the ``wanted`` responses, each as its newest copy has it.

    Rows are shuffled once, by response and before their answers unfold; all that
    follows groups by response too.
    """
    def build(rows: DataFrame) -> DataFrame:
        maps = gold.answer_maps(rows.select("landing_id", F.explode("given").alias("a")).select("landing_id", "a.*"))
        responses = maps.join(rows.select("landing_id", *schemas.SUBMISSION_COLUMNS), "landing_id", "left")
        return gold.newest_responses(responses, plan, by=ID).select("*", *gold.contact_columns(plan))

    leads = build(rows.repartition("landing_id").join(wanted.select(*ID), "landing_id", "left_semi"))
    if wanted.where("landing_id IS NULL").limit(1).count():
        leads = leads.unionByName(build(rows.where("landing_id IS NULL")))
    return leads


def _apply_days(table: VersionedTable, bronze: DataFrame, labels: DataFrame, days: dict[str, str]) -> None:
    """Merge the bronze rows of some days into the three tables.

    Contacts are settled on slim rows first. Whole responses are built only for
    contacts whose row in gold changes.
    """
    log = table.committed()
    earlier = bronze.where(F.col("_day").isin([d for d in table.days() if d not in days]))
    rows = _parsed(bronze.where(F.col("_day").isin(list(days))))
    counts = stage(rows.select("_day", F.explode("given").alias("a")).where("a.question_ref IS NOT NULL")
                   .groupBy("_day", "a.question_ref").agg(F.count(F.lit(1)).alias("answer_rows")), "answer-counts")
    if log:
        counts = counts.unionByName(table.current("counts").where(~F.col("_day").isin(list(days))))
    total = counts.groupBy("question_ref").agg(F.sum("answer_rows").alias("answer_rows"))
    plan = gold.column_plan(gold.names_from_counts(total, labels))
    keys = gold.contact_refs(plan)
    notes = {"contact_refs": keys, "columns": plan}
    if not log or log[-1]["contact_refs"] != keys:
        # The first load, or another question now gives the email or phone: all contacts are new.
        rows = rows.unionByName(_parsed(earlier)) if log else rows
        index = stage(response_index(rows, plan), "response-index")
        newest = stage(newest_of_contacts(index).select(*ID), "newest-responses")
        table.commit({"counts": counts, "index": index, "leads": _leads(rows, newest, plan)}, days, **notes)
        return

    ids = stage(rows.select(*ID).distinct(), "changed-responses")
    # Responses seen before are looked for by id alone. They are mostly few, so that the tables
    # below needn't be shuffled to find them.
    index = table.current("index")
    known = stage(rows_within(earlier.select(*ID).unionByName(index.select(*ID)), ID, ids).distinct(), "known-responses")
    rows = rows.unionByName(_parsed(rows_within(earlier, ID, known)))
    index, newest = replace_responses(index, stage(response_index(rows, plan), "response-index"), known)
    newest = stage(newest, "newest-responses")
    before = table.current("leads")
    unchanged = rows_within(rows_without(before.select(*gold.CONTACT_KEYS, *ID), ID, known), [*gold.CONTACT_KEYS, *ID], newest)
    changed = stage(rows_without(newest, gold.CONTACT_KEYS, unchanged), "changed-contacts")
    wanted = changed.where("responses IS NOT NULL")
    # What neither the new rows nor gold hold: older responses of contacts that lost their newest one.
    older = stage(rows_without(wanted, ID, ids).select(*ID), "older-responses")
    if older.limit(1).count():
        rows = rows.unionByName(_parsed(rows_within(earlier, ID, older)))
    leads = rows_without(before, gold.CONTACT_KEYS, changed).unionByName(_leads(rows, wanted, plan))
    table.commit({"counts": counts, "index": index, "leads": leads}, days, **notes)


def _batches(days: dict[str, str], size: int) -> Iterator[dict[str, str]]:
    """Days in order, some at a time; rows without a date come last, alone."""
    dated = sorted(d for d in days if d != NO_DAY)
    for i in range(0, len(dated), size):
        yield {d: days[d] for d in dated[i:i + size]}
    if NO_DAY in days:
        yield {NO_DAY: days[NO_DAY]}


def incremental_gold_refresh(spark: SparkSession, root: str, out: str | None = None,
                             days_at_once: int = DAYS_AT_ONCE) -> DataFrame:
    """Bring gold up to date with all days that are new or have changed input.

    A day is applied and recorded by one commit, so after a stop the next run
    goes on with the first day not recorded. Applying a day again changes
    nothing. The result equals gold built anew from all rows.
    """
    use_utc(spark)
    table = VersionedTable(spark, out or history_dir(spark, root, "refreshed_gold"))
    bronze = common.bronze_responses(spark, root)
    labels = gold.question_label_map(silver.questions_dim(common.bronze_questions(spark, root)))
    done = table.days()
    pending = {d: digest for d, digest in ingest_days(bronze).items() if done.get(d) != digest}
    day = F.to_date(fx.parse_ingest_timestamp(F.col("ingested_at"))).cast("string")
    dated = bronze.withColumn("_day", F.coalesce(day, F.lit(NO_DAY)))
    for days in _batches(pending, days_at_once):
        _apply_days(table, dated, labels, days)
    log = table.committed()
    if not log:
        return gold.gold_leads(*(f(bronze) for f in (silver.answers_fact, silver.submissions_fact)),
                               silver.questions_dim(common.bronze_questions(spark, root)))
    return gold.lead_columns(table.current("leads"), [tuple(c) for c in log[-1]["columns"]])
