"""What leads choose, who they are and how forms score them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formlake import functions as fx
from formlake import schemas
from formlake.operators.ranking import latest_per_group, ordered_values
from formlake.sources.sizing import broadcast_if_small


def service_interest_sets(bronze: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Sets of multi-select labels that at least ``min_support`` of all responses
    with such labels choose together: ``labels, responses, support, lift``.

    A response's labels are pooled over its exports. Sets are grown in parallel
    from conditional trees (FP-growth), so no pairs of responses are formed.
    ``lift`` compares a set's support with what independent choices would give.
    """
    from pyspark.ml.fpm import FPGrowth

    answers = F.explode(fx.parse_answers(F.col("answers"), schemas.MULTI_SELECT_ANSWERS)).alias("a")
    picked = bronze.where("landing_id IS NOT NULL").select("landing_id", answers) \
        .select("landing_id", F.explode("a.choices.labels").alias("label")).where("label IS NOT NULL")
    baskets = picked.groupBy("landing_id").agg(F.collect_set("label").alias("items")).select("items").checkpoint()
    total = baskets.count()
    # The miner rounds its threshold up to whole baskets; the exact test follows.
    model = FPGrowth(itemsCol="items", minSupport=min_support * (1 - 1e-9)).fit(baskets)
    support = F.col("freq") / F.lit(float(max(total, 1)))
    found = model.freqItemsets.select(F.array_sort("items").alias("labels"), F.col("freq").alias("responses"), support.alias("support")) \
        .where(F.col("support") >= min_support).checkpoint()
    single = found.where(F.size("labels") == 1).select(F.col("labels")[0].alias("label"), F.col("support").alias("alone"))
    expected = found.select("labels", F.explode("labels").alias("label")).join(single, "label") \
        .groupBy("labels").agg(F.product("alone").alias("expected"))
    return found.join(expected, "labels").select("labels", "responses", "support", (F.col("support") / F.col("expected")).alias("lift"))


def latest_scored_items(pages: DataFrame) -> DataFrame:
    """One row per response of scored pages, as last fetched: ``form_id,
    landing_id, source, score``."""
    items = fx.parse_scored_items(F.col("payload"))
    rows = pages.select("form_id", "fetched_at", "page_id", F.posexplode(items).alias("at", "item")).select(
        "form_id", F.coalesce("item.landing_id", F.lit("")).alias("landing_id"), "fetched_at", "page_id", "at",
        fx.hidden_source(F.col("item.hidden")).alias("source"), fx.computed_score(F.col("item.calculated")).alias("score"))
    return latest_per_group(rows, ["form_id", "landing_id"], ["fetched_at", "page_id", "at"]) \
        .select("form_id", "landing_id", "source", "score")


def score_distribution(pages: DataFrame) -> DataFrame:
    """How often each form computed each score, per source of the lead:
    ``form_id, source, score, responses, cumulative_share``.

    A response that several pages list counts once, as last fetched. Responses
    without a score have a row of their own and no share. Scores are counted
    before they are ranked, and the ranking is spread over tasks, so neither a
    busy form nor one with very many scores gathers in one task.
    """
    latest = latest_scored_items(pages).drop("landing_id").checkpoint()
    group = ["form_id", "source"]
    scored = ordered_values(latest, group, "score").select(
        *group, "score", F.col("n").alias("responses"), (F.col("upto") / F.col("total")).alias("cumulative_share"))
    unscored = latest.where("score IS NULL").groupBy(*group, "score").agg(F.count(F.lit(1)).alias("responses"))
    return scored.unionByName(unscored.withColumn("cumulative_share", F.lit(None).cast("double")))


#: Scores beyond this are learned from as if they were this large, so that sums stay exact.
SCORE_LIMIT = 1e12


def predict_lead_score(pages: DataFrame, weight: int = 20) -> DataFrame:
    """Each response with an estimate of its score, learned from the others:
    ``form_id, landing_id, score, predicted_score``.

    The estimate is the mean score of the form's other responses from the same
    source. It is drawn towards that source's mean over all forms, and this towards
    the mean of all, as if ``weight`` more responses had it, so rare sources and new
    forms get sound estimates. A response's own score is taken out of every sum;
    sums are decimal, so nothing of it is left. Only a response without any other
    scored one has no estimate.
    """
    own = F.greatest(F.least("score", F.lit(SCORE_LIMIT)), F.lit(-SCORE_LIMIT)).cast("decimal(20,6)")
    rows = latest_scored_items(pages).withColumn("own", F.when(F.col("score").isNotNull(), own)).checkpoint()
    cells = rows.groupBy("form_id", "source").agg(
        F.coalesce(F.sum("own"), F.lit(0)).alias("form_sum"), F.count("own").alias("form_n")).checkpoint()
    sources = cells.groupBy("source").agg(F.sum("form_sum").alias("source_sum"), F.sum("form_n").alias("source_n"))
    total, scored = cells.agg(F.sum("form_sum"), F.sum("form_n")).first()
    sums = broadcast_if_small(cells.alias("c").join(sources.alias("s"), F.expr("c.source <=> s.source")).select("c.*", "source_sum", "source_n"))

    has_score = F.col("own").isNotNull().cast("long")

    def others(total: Column, n: Column) -> tuple[Column, Column]:
        return (total - F.coalesce("own", F.lit(0))).cast("double"), n - has_score

    all_sum, all_n = others(F.lit(total), F.lit(scored))
    source_sum, source_n = others(F.col("source_sum"), F.col("source_n"))
    form_sum, form_n = others(F.col("form_sum"), F.col("form_n"))
    overall = F.when(all_n > 0, all_sum / all_n)
    by_source = (source_sum + weight * overall) / (source_n + weight)
    by_form = (form_sum + weight * by_source) / (form_n + weight)
    return rows.alias("r").join(sums.alias("t"), F.expr("r.form_id <=> t.form_id AND r.source <=> t.source")) \
        .select("r.form_id", "r.landing_id", "r.score", by_form.alias("predicted_score"))


def lead_demographics(answers: DataFrame, names: DataFrame, people: DataFrame, responses: DataFrame) -> DataFrame:
    """How many people gave each answer to choice and yes/no questions, per topic:
    ``topic, value, people, share``.

    Questions of all forms that share a label (``base_name`` of ``names``) are one
    topic. ``people`` assigns responses to persons (``component_id``), and each
    person counts once per topic, with the answer of their latest response. Both
    choices, within a response and among a person's, are made before the shuffle.
    """
    value = F.lower(F.regexp_replace("answer_value", r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$", ""))
    given = answers.where(F.col("answer_type").isin("choice", "boolean") & ~fx.is_blank(F.col("answer_value"))) \
        .join(names.select("question_ref", F.col("base_name").alias("topic")), "question_ref") \
        .groupBy("landing_id", "topic").agg(F.min(F.struct("answer_pos", value.alias("value")))["value"].alias("value"))
    dated = given.join(people.select("landing_id", "component_id"), "landing_id") \
        .join(responses.select("landing_id", "submitted_at_ts"), "landing_id")
    latest = dated.groupBy("component_id", "topic").agg(F.max(F.struct("submitted_at_ts", "landing_id", "value"))["value"].alias("value"))
    counts = latest.groupBy("topic", "value").agg(F.count(F.lit(1)).alias("people"))
    totals = counts.groupBy("topic").agg(F.sum("people").alias("total"))
    return counts.join(totals, "topic").select("topic", "value", "people", (F.col("people") / F.col("total")).alias("share"))
