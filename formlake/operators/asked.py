"""Answers joined to the form version that respondents saw: an as-of join."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formlake import functions as fx
from formlake import schemas
from formlake.operators.landing import parsed_definitions
from formlake.operators.ranking import latest_per_group, median, ordered_values

#: Most form versions, each with all its questions, that are broadcast.
BROADCAST_VERSIONS = 20_000
#: Parts that each form's responses are dealt into when versions are too many to broadcast.
SALTS = 32


def _questions(versions: DataFrame) -> DataFrame:
    """First field of every id in each version, in document order, fields nested
    in groups included: ``version_id, questions`` (a map from id to title and flag)."""
    level = versions.select("version_id", F.posexplode("fields").alias("at", "f")).select(
        "version_id", F.array("at").alias("place"), "f")
    levels = []
    # One pass per level of nesting; forms nest groups a level or two deep.
    while level.limit(1).count():
        levels.append(level.select(
            "version_id", F.col("f.id").alias("id"),
            F.struct("place", F.col("f.title").alias("title"),
                     F.coalesce("f.validations.required", F.lit(False)).alias("required")).alias("question")))
        nested = F.from_json("f.properties", f"fields ARRAY<{schemas.FORM_FIELD}>")["fields"]
        level = level.select("version_id", "place", F.posexplode(nested).alias("at", "f")).select(
            "version_id", F.concat("place", F.array("at")).alias("place"), "f").checkpoint()
    if not levels:
        return versions.select("version_id", F.lit(None).cast(_QUESTIONS).alias("questions"))
    fields = levels[0]
    for deeper in levels[1:]:
        fields = fields.unionByName(deeper)
    first = fields.where("id IS NOT NULL").groupBy("version_id", "id").agg(F.min("question").alias("q"))
    entry = F.struct("id", F.struct("q.title", "q.required"))
    return first.groupBy("version_id").agg(F.map_from_entries(F.collect_list(entry)).cast(_QUESTIONS).alias("questions"))


_QUESTIONS = "map<string,struct<title:string,required:boolean>>"


def form_versions(definitions: DataFrame) -> DataFrame:
    """Usable versions of every form with the time they went live and the time
    the next one did: ``form_id, version, live_from, live_to, required,
    questions``. ``required`` holds the ids of required top-level fields.

    Of versions fetched at the same time the greatest counts, then the greatest
    text. The window sees one form's fetches, a few per version.
    """
    usable = parsed_definitions(definitions).where("version IS NOT NULL AND fetched_at IS NOT NULL")
    fetched = latest_per_group(usable, ["form_id", "fetched_at"], ["version", "payload"])
    after = F.lead("fetched_at").over(Window.partitionBy("form_id").orderBy("fetched_at"))
    required = F.transform(F.filter("fields", lambda f: f["validations"]["required"]), lambda f: f["id"])
    versions = fetched.select(F.xxhash64("form_id", "fetched_at").alias("version_id"), "form_id", "version", "fields", required.alias("required"),
                              F.col("fetched_at").alias("live_from"), after.alias("live_to")).checkpoint()
    return versions.drop("fields").join(_questions(versions), "version_id", "left").drop("version_id")


def answers_as_asked(bronze: DataFrame, definitions: DataFrame, broadcast_versions: int = BROADCAST_VERSIONS) -> DataFrame:
    """Every answer with title and required flag of its question in the version
    of the form that was live when the response was submitted.

    Responses meet their version before their answers are exploded, and look up
    questions in its map, so there is one join for all answers of a response.
    """
    referer = fx.parse_metadata(F.col("metadata"))["referer"]
    rows = bronze.select("landing_id", "answers", fx.form_id_from_referer(referer).alias("form_id"),
                         fx.parse_event_timestamp(F.col("submitted_at")).alias("at"))
    answers = with_live_version(rows, form_versions(definitions), broadcast_versions).select(
        "landing_id", "r.form_id", "version", "questions", F.posexplode(fx.parse_answers(F.col("answers"))).alias("answer_pos", "a"))
    asked = F.try_element_at("questions", F.col("a.field.id"))
    return answers.select(
        "landing_id", "form_id", "version", F.col("answer_pos").cast("int").alias("answer_pos"), F.col("a.field.id").alias("question_id"),
        asked["title"].alias("question_title"), asked["required"].alias("question_required"), fx.answer_value(F.col("a")).alias("answer_value"))


def with_live_version(rows: DataFrame, versions: DataFrame, broadcast_versions: int = BROADCAST_VERSIONS) -> DataFrame:
    """Join ``rows`` (alias ``r``, with ``landing_id, form_id, at``) to the version
    (alias ``v``) of their form that was live at ``at``, if there was one.

    Versions are broadcast when there are few. Else each form's responses are
    dealt over several tasks, as one form may hold a third of them.
    """
    versions = versions.checkpoint()
    live = (F.col("r.form_id") == F.col("v.form_id")) & (F.col("at") >= F.col("live_from")) \
        & (F.col("live_to").isNull() | (F.col("at") < F.col("live_to")))
    if versions.count() <= broadcast_versions:
        versions = F.broadcast(versions)
    else:
        rows = rows.withColumn("salt", F.pmod(F.xxhash64("landing_id", "at"), F.lit(SALTS)))
        versions = versions.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        live = live & (F.col("r.salt") == F.col("v.salt"))
    return rows.alias("r").join(versions.alias("v"), live, "left")


def form_version_performance(responses: DataFrame, answers: DataFrame, definitions: DataFrame) -> DataFrame:
    """How respondents did with each version of a form: ``responses``, the share
    that answered all required questions, mean number of questions answered and
    median seconds from opening to submitting.

    ``responses`` has one row per response (``landing_id, form_id,
    submitted_at_ts, landed_at_ts``). Those without a live version are left out.
    """
    answered = answers.where("landing_id IS NOT NULL AND question_id IS NOT NULL").groupBy("landing_id").agg(
        F.collect_set("question_id").alias("given"),
        F.size(F.collect_set(F.when(F.col("answer_value") != "", F.col("question_id")))).alias("answered"))
    placed = responses.where("form_id IS NOT NULL AND submitted_at_ts IS NOT NULL").withColumn("at", F.col("submitted_at_ts"))
    seconds = (F.unix_micros("submitted_at_ts") - F.unix_micros("landed_at_ts")) / 1e6
    rows = with_live_version(placed, form_versions(definitions)).where("version IS NOT NULL").select(
        "landing_id", "r.form_id", "version", "required", seconds.alias("seconds")).join(answered, "landing_id", "left")
    lacking = F.size(F.array_except("required", F.coalesce("given", F.array().cast("array<string>"))))
    key = ["form_id", "version"]
    rows = rows.select(*key, "seconds", (lacking == 0).cast("int").alias("complete"), F.coalesce("answered", F.lit(0)).alias("answered")).checkpoint()
    measures = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("responses"), F.avg("complete").alias("complete_share"),
                                      F.avg("answered").alias("mean_answered"))
    times = ordered_values(rows, key, "seconds").groupBy(*key).agg(median("seconds").alias("median_seconds"))
    return measures.join(times, key, "left")
