"""Silver -> gold: pivot answers to one wide row per response, name the columns,
clean contact fields and keep the latest response per contact.

Shuffles: the pivot aggregates twice (by response and question, then by
response) after one exchange of the answers by response; the join to
submissions is on ``landing_id`` too; choosing each contact's newest response is one more partial
aggregation on (email, phone), done before answers become columns. The only driver-side data is the list of answered question
refs with their labels, which is bounded by the number of questions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formlake import functions as fx
from formlake import schemas
from formlake.operators.ranking import col, latest_per_group, rank_within_groups
from formlake.sources.sizing import broadcast_if_small

CONTACT_KEYS = ["email", "phone"]
RECENCY_ORDER = ["submitted_at_ts", "landing_id", "ingested_at_ts"]


def answered_refs(answers: DataFrame) -> list[str]:
    """Distinct non-NULL question refs of the answers, in ascending order; each
    becomes a column of the wide table."""
    rows = (
        answers.where(F.col("question_ref").isNotNull())
        .select("question_ref").distinct().collect()
    )
    return sorted(r[0] for r in rows)


def answers_by_response(answers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per landing id (NULL ids together) with a map ref -> chosen value,
    each group of ``by`` on its own.

    The chosen value of a ref is its non-NULL value with the smallest
    ``answer_pos``, ties to the smallest value. Answers with a NULL ref keep
    the response's row but add no entry.

    Answers are shuffled once, by response, and not sorted before that: nearly
    every one is the only one of its question, so combining them first saves
    little. Answers without a landing id are one group and are combined first.
    """
    known = answers.where("landing_id IS NOT NULL").repartition(*by, "landing_id")
    return answer_maps(known, by).unionByName(answer_maps(answers.where("landing_id IS NULL"), by))


def answer_maps(answers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``answers_by_response`` of answers that are dealt out by response already."""
    best = answers.groupBy(*by, "landing_id", "question_ref").agg(
        F.min(F.when(F.col("answer_value").isNotNull(),
                     F.struct("answer_pos", "answer_value"))).alias("best")
    )
    entry = F.when(F.col("question_ref").isNotNull(),
                   F.struct("question_ref", F.col("best.answer_value").alias("v")))
    return best.groupBy(*by, "landing_id").agg(
        F.map_from_entries(F.collect_list(entry)).alias("by_ref")
    )


def pivot_answers(answers: DataFrame, refs: Sequence[str] | None = None,
                  names: Mapping[str, str] | None = None) -> DataFrame:
    """Long answers -> one row per response, one STRING column per ref.

    Columns follow ascending ref order and are named by ``names`` (default:
    the ref itself). Pass ``refs`` to skip the discovery job.
    """
    if refs is None:
        refs = answered_refs(answers)
    names = names or {}
    by_ref = answers_by_response(answers)
    return by_ref.select(
        "landing_id",
        *[F.col("by_ref").getItem(r).alias(names.get(r, r)) for r in sorted(refs)],
    )


def question_label_map(dim: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One short label per question ref: the most frequent non-NULL short
    title of the ref (ties to the smallest), and how many distinct ones exist.
    Each group of ``by`` has labels of its own."""
    counts = (
        dim.where(F.col("question_ref").isNotNull())
        .groupBy(*by, "question_ref", "question_title_short").count()
    )
    label = F.min(F.when(F.col("question_title_short").isNotNull(),
                         F.struct((-F.col("count")).alias("n"),
                                  F.col("question_title_short").alias("label"))))
    return counts.groupBy(*by, "question_ref").agg(
        label.getField("label").alias("label"),
        F.count("question_title_short").alias("distinct_labels"),
    )


def assign_column_names(refs: Sequence[tuple[str, int, str]],
                        reserved: Sequence[str] = schemas.GOLD_RESERVED) -> dict[str, str]:
    """Unique (ignoring case) column names for refs.

    ``refs`` holds (ref, answer_rows, base_name). Refs are served by
    descending answer_rows, then ascending ref; a taken name gets the
    smallest free suffix ``_k`` with k >= 2.
    """
    taken = {r.lower() for r in reserved}
    names = {}
    for ref, _rows, base in sorted(refs, key=lambda t: (-t[1], t[0])):
        name = base
        k = 2
        while name.lower() in taken:
            name = f"{base}_{k}"
            k += 1
        taken.add(name.lower())
        names[ref] = name
    return names


def answer_counts(answers: DataFrame) -> DataFrame:
    """Answer rows of every non-NULL question ref."""
    return answers.where(F.col("question_ref").isNotNull()) \
        .groupBy("question_ref").agg(F.count(F.lit(1)).alias("answer_rows"))


def gold_column_names(answers: DataFrame, labels: DataFrame) -> DataFrame:
    """Gold column name of every answered ref, with its position and base name."""
    return names_from_counts(answer_counts(answers), labels)


def names_from_counts(counts: DataFrame, labels: DataFrame) -> DataFrame:
    """``gold_column_names`` from the answer rows of each ref."""
    spark = counts.sparkSession
    stats = (
        counts.join(labels.select("question_ref", "label"), "question_ref", "left")
        .select(
            "question_ref", "answer_rows",
            F.when(F.col("label").isNotNull() & (F.col("label") != ""), F.col("label"))
            .otherwise(F.col("question_ref")).alias("base_name"),
        )
    )
    rows = stats.collect()
    triples = [(r["question_ref"], r["answer_rows"], r["base_name"]) for r in rows]
    names = assign_column_names(triples)
    ordered = sorted(triples, key=lambda t: t[0].encode("utf-8"))
    data = [(ref, pos, rows_, base, names[ref])
            for pos, (ref, rows_, base) in enumerate(ordered, start=1)]
    return spark.createDataFrame(
        data,
        "question_ref STRING, column_position INT, answer_rows BIGINT, "
        "base_name STRING, column_name STRING",
    )


def column_names_by_day(answers: DataFrame, labels: DataFrame) -> DataFrame:
    """Gold's columns as each day's answers alone would give them, and how they
    changed since the day before that has answers: ``ingest_date,
    column_names, added, removed``, all sorted.

    ``answers`` carry a ``run_date``. Counts per question and day are small;
    the names of one day are given out in one task.
    """
    base = F.coalesce(F.when(F.col("label") != "", F.col("label")), F.col("question_ref"))
    asked = answers.groupBy("run_date", "question_ref").agg(F.count(F.lit(1)).alias("answer_rows")) \
        .join(labels.select("question_ref", "label"), "question_ref", "left") \
        .select("run_date", "question_ref", "answer_rows", base.alias("base_name"))

    def name_day(pdf):
        refs = pdf[pdf["question_ref"].notna()][["question_ref", "answer_rows", "base_name"]]
        names = assign_column_names(list(refs.itertuples(index=False, name=None)))
        return pdf.head(1)[["run_date"]].assign(column_names=[sorted(names.values())])

    days = asked.groupBy("run_date").applyInPandas(name_day, "run_date DATE, column_names ARRAY<STRING>")
    # One row per calendar day: a window over all of them is small.
    before = F.coalesce(F.lag("column_names").over(Window.orderBy("run_date")), F.array().cast("array<string>"))
    return days.withColumn("before", before).select(
        F.col("run_date").alias("ingest_date"), "column_names",
        F.array_except("column_names", "before").alias("added"), F.array_except("before", "column_names").alias("removed"))


def leads_by_day(answers: DataFrame, submissions: DataFrame, dim: DataFrame,
                 reserved: Sequence[str] = (*schemas.GOLD_RESERVED, "run_date")) -> DataFrame:
    """Gold leads of every ``run_date``, as that date's silver alone gives them.

    Column names, labels and newest responses are decided within a date, all dates
    in one pass. The result has every column that some date has; names that differ
    only in case are one column.
    """
    day = ["run_date"]
    label = F.coalesce(F.when(F.col("label") != "", F.col("label")), F.col("question_ref"))
    asked = answers.where("question_ref IS NOT NULL").groupBy(*day, "question_ref").agg(F.count(F.lit(1)).alias("answer_rows")) \
        .join(question_label_map(dim, day), [*day, "question_ref"], "left").select(*day, "question_ref", "answer_rows", label.alias("base_name"))

    def name_day(pdf):
        names = assign_column_names(list(pdf[["question_ref", "answer_rows", "base_name"]].itertuples(index=False, name=None)), reserved)
        return pdf[[*day, "question_ref"]].assign(column_name=pdf["question_ref"].map(names))

    # One row per date and question.
    names = asked.groupBy(*day).applyInPandas(name_day, "run_date DATE, question_ref STRING, column_name STRING").checkpoint()
    key = F.lower("column_name")
    plan = [(r[0], r[1]) for r in names.groupBy(key).agg(F.min("column_name"), F.min("question_ref").alias("ref")).orderBy("ref").collect()]
    named = names.groupBy(*day).agg(F.map_from_entries(F.collect_list(F.struct("question_ref", key))).alias("names"))
    responses = answers_by_response(answers, day).join(broadcast_if_small(named), "run_date", "left").select(
        *day, "landing_id", F.transform_keys("by_ref", lambda ref, _: F.col("names")[ref]).alias("by_ref"))
    times = submissions.select(*day, "landing_id", *schemas.SUBMISSION_COLUMNS)
    newest = newest_responses(responses.join(times, [*day, "landing_id"], "left"), plan, by=day)
    return lead_columns(newest, plan, keep=day)


def column_plan(names_df: DataFrame) -> list[tuple[str, str]]:
    """(ref, column_name) pairs in gold column order (ascending ref)."""
    rows = names_df.select("question_ref", "column_name", "column_position").collect()
    return [(r[0], r[1]) for r in sorted(rows, key=lambda r: r[2])]


def wide_responses(answers: DataFrame, submissions: DataFrame,
                   plan: Sequence[tuple[str, str]] | None = None) -> DataFrame:
    """Pivoted answers left-joined to their submissions on ``landing_id``.

    ``plan`` gives (ref, column name) pairs; by default every answered ref
    becomes a column named by the ref. Responses with no answer rows are
    absent; a repeated landing id in submissions yields one row per copy.
    """
    if plan is None:
        plan = [(r, r) for r in answered_refs(answers)]
    by_ref = answers_by_response(answers)
    pivoted = by_ref.select(
        "landing_id", *[F.col("by_ref").getItem(ref).alias(name) for ref, name in plan]
    )
    subs = submissions.select("landing_id", *schemas.SUBMISSION_COLUMNS)
    return pivoted.join(subs, "landing_id", "left")


def add_missing_labels(wide: DataFrame, labels: Sequence[str] = schemas.GOLD_REQUIRED_LABELS) -> DataFrame:
    """Add each label column gold needs that nobody answered, as NULL text."""
    present = {c.lower() for c in wide.columns}
    missing = [name for name in labels if name.lower() not in present]
    if not missing:
        return wide
    head = [c for c in wide.columns if c not in schemas.SUBMISSION_COLUMNS]
    return wide.select(
        *[col(c) for c in head],
        *[F.lit(None).cast("string").alias(name) for name in missing],
        *[col(c) for c in schemas.SUBMISSION_COLUMNS],
    )


def clean_leads(wide: DataFrame, plus_only: bool = False) -> DataFrame:
    """Standardize country, city and phone of renamed wide responses.

    ``country_final`` is the first non-NULL of country, country_other and
    region, which are dropped; city is title-cased; the phone loses its
    first character. Every other column passes unchanged.
    """
    wide = add_missing_labels(wide)
    dropped = {"country", "country_other", "region"}
    out = []
    for c in wide.columns:
        if c in dropped:
            continue
        if c == "city":
            out.append(fx.title_case_city(col(c)).alias(c))
        elif c == "phone":
            out.append(fx.strip_phone_prefix(col(c), plus_only).alias(c))
        else:
            out.append(col(c))
    out.append(F.coalesce(col("country"), col("country_other"), col("region")).alias("country_final"))
    return wide.select(*out)


def daily_contacts(answers: DataFrame, submissions: DataFrame, labels: DataFrame) -> DataFrame:
    """Email, phone and times of each day's responses, as gold over that day
    alone has them: ``run_date, landing_id, email, phone, submitted_at_ts,
    ingested_at_ts``.

    ``answers`` and ``submissions`` carry a ``run_date``. Several questions can
    be labelled as an email; the one a day's responses answer most often gives
    that day's column, so it may change from day to day. All days are worked
    out in one pass, and only contact answers are kept, not the whole pivot.
    """
    name = F.lower(F.coalesce(F.when(F.col("label") != "", F.col("label")), F.col("question_ref")))
    asked = answers.where(F.col("question_ref").isNotNull()) \
        .groupBy("run_date", "question_ref").agg((-F.count(F.lit(1))).alias("n")) \
        .join(labels.select("question_ref", "label"), "question_ref", "left").withColumn("name", name)
    chosen = asked.groupBy("run_date").agg(*(
        F.min(F.when(F.col("name") == k, F.struct("n", "question_ref")))["question_ref"].alias(f"{k}_ref")
        for k in CONTACT_KEYS))

    def first_value(key: str):
        given = (F.col("question_ref") == F.col(f"{key}_ref")) & F.col("answer_value").isNotNull()
        return F.min(F.when(given, F.struct("answer_pos", "answer_value")))["answer_value"].alias(key)

    # One row per calendar day: a bounded broadcast.
    found = answers.join(F.broadcast(chosen), "run_date").groupBy("run_date", "landing_id") \
        .agg(*(first_value(k) for k in CONTACT_KEYS)).withColumn("phone", fx.strip_phone_prefix(F.col("phone")))
    times = submissions.select("run_date", "landing_id", "submitted_at_ts", "ingested_at_ts")
    return found.join(times, ["run_date", "landing_id"], "left")


def recency_order():
    return [F.col(c).desc_nulls_last() for c in RECENCY_ORDER]


def rank_by_recency(cleaned: DataFrame) -> DataFrame:
    """Rank each cleaned response within its (email, phone) contact, newest first."""
    slim = cleaned.select("landing_id", "email", "phone", "submitted_at_ts", "ingested_at_ts")
    return rank_within_groups(slim, CONTACT_KEYS, recency_order(),
                              rank_col="recency_rank", size_col="contact_rows")


def _split_anonymous(df: DataFrame):
    anonymous = F.col("email").isNull() & F.col("phone").isNull()
    return df.where(~anonymous), df.where(anonymous)


def latest_per_contact(cleaned: DataFrame, keep_anonymous: bool = False) -> DataFrame:
    """The response gold keeps per contact, with the contact's row count."""
    slim = cleaned.select("email", "phone", "landing_id", "submitted_at_ts", "ingested_at_ts")
    if not keep_anonymous:
        return latest_per_group(slim, CONTACT_KEYS, RECENCY_ORDER, count_as="responses")
    known, anonymous = _split_anonymous(slim)
    return latest_per_group(known, CONTACT_KEYS, RECENCY_ORDER, count_as="responses").unionByName(
        anonymous.withColumn("responses", F.lit(1).cast("long"))
    )


def gold_leads(answers: DataFrame, submissions: DataFrame, dim: DataFrame,
               keep_anonymous: bool = False, plus_only: bool = False) -> DataFrame:
    """Silver -> gold lead table: one readable row per contact.

    The newest response of each contact is chosen while its answers are still
    one small map; only chosen responses get a column per question.
    """
    plan = column_plan(gold_column_names(answers, question_label_map(dim)))
    return lead_columns(newest_responses(mapped_responses(answers, submissions), plan, keep_anonymous, plus_only), plan, plus_only)


def mapped_responses(answers: DataFrame, submissions: DataFrame) -> DataFrame:
    """Answered responses with their answers as a map ``by_ref``, joined to their submissions."""
    return answers_by_response(answers).join(
        submissions.select("landing_id", *schemas.SUBMISSION_COLUMNS), "landing_id", "left")


def lead_columns(newest: DataFrame, plan: Sequence[tuple[str, str]], plus_only: bool = False,
                 keep: Sequence[str] = ()) -> DataFrame:
    """Chosen responses with a column per question, cleaned, and the columns to ``keep``."""
    wide = newest.select(*keep, "landing_id", *[F.col("by_ref").getItem(ref).alias(name) for ref, name in plan],
                         *schemas.SUBMISSION_COLUMNS)
    return clean_leads(wide, plus_only)


def contact_refs(plan: Sequence[tuple[str, str]]) -> list[str | None]:
    """The refs whose answers are gold's email and phone."""
    refs = {name.lower(): ref for ref, name in plan}
    return [refs.get(k) for k in CONTACT_KEYS]


def contact_columns(plan: Sequence[tuple[str, str]], plus_only: bool = False) -> list[Column]:
    """Email and phone of a response with a map ``by_ref``, as gold has them."""
    email, phone = (F.lit(None).cast("string") if r is None else F.col("by_ref").getItem(r) for r in contact_refs(plan))
    return [email.alias("email"), fx.strip_phone_prefix(phone, plus_only).alias("phone")]


def newest_responses(responses: DataFrame, plan: Sequence[tuple[str, str]],
                     keep_anonymous: bool = False, plus_only: bool = False, by: Sequence[str] = ()) -> DataFrame:
    """The rows of ``responses`` (answers as a map ``by_ref``) that gold keeps,
    for each group of ``by`` on its own.

    Rows tied on all of ``RECENCY_ORDER`` are told apart by a hash of the rest.
    """
    rest = [c for c in schemas.SUBMISSION_COLUMNS if c not in RECENCY_ORDER]
    tie = F.xxhash64(F.sort_array(F.map_entries("by_ref")), *rest)
    rows = responses.select(*by, *contact_columns(plan, plus_only),
                            F.struct(*responses.columns).alias("row"), F.struct(*RECENCY_ORDER, tie.alias("tie")).alias("age"))
    known, anonymous = _split_anonymous(rows) if keep_anonymous else (rows, None)
    newest = known.groupBy(*by, *CONTACT_KEYS).agg(F.max_by("row", "age").alias("row")).select("row.*")
    return newest if anonymous is None else newest.unionByName(anonymous.select("row.*"))


def lead_count(answers: DataFrame, dim: DataFrame) -> int:
    """Number of rows that ``gold_leads`` gives, from the contact answers alone.

    Other answers lose their question and value, so that they only stand for
    their response.
    """
    plan = column_plan(gold_column_names(answers, question_label_map(dim)))
    is_contact = F.col("question_ref").isin([r for r in contact_refs(plan) if r is not None])
    slim = answers.select("landing_id", *(F.when(is_contact, F.col(c)).alias(c) for c in ("question_ref", "answer_pos", "answer_value")))
    return answers_by_response(slim).select(*contact_columns(plan)).distinct().count()


def renamed_wide(answers: DataFrame, submissions: DataFrame, dim: DataFrame) -> DataFrame:
    """Wide responses with gold column names and every needed label present."""
    names = gold_column_names(answers, question_label_map(dim))
    return add_missing_labels(wide_responses(answers, submissions, column_plan(names)))
