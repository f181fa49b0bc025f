from pyspark.sql import functions as F

from fixture_rows import frames
from formlake import schemas
from formlake.operators import gold, silver
from formlake.operators.ranking import latest_per_group


def silver_frames(spark):
    bronze, questions = frames(spark)
    return silver.answers_fact(bronze), silver.submissions_fact(bronze), silver.questions_dim(questions)


def test_silver_counts(spark):
    answers, subs, dim = silver_frames(spark)
    assert dim.count() == 10
    assert subs.count() == 7
    # Both answers of L7 survive: the empty text is valid JSON.
    assert answers.count() == 23
    assert answers.where("landing_id = 'L7'").count() == 2


def test_question_labels(spark):
    _, _, dim = silver_frames(spark)
    labels = dict(dim.select("question_ref", "question_title_short").collect())
    assert labels["r06"] == "country" and labels["r07"] == "country_other"
    assert labels["r10"] == "available_funding"
    desc = dict(dim.select("question_ref", "question_description").collect())
    assert desc["r01"] == "Legal name" and desc["r02"] is None


def test_submission_attribution(spark):
    _, subs, _ = silver_frames(spark)
    rows = {r["landing_id"]: r for r in subs.collect()}
    assert rows["L2"]["utm_campaign"] == "spring%20sale" and rows["L2"]["utm_medium"] == "email"
    assert rows["L3"]["typeform_source"] == "blog.example" and rows["L3"]["utm_source"] is None
    assert rows["L4"]["utm_source"] is None


def test_gold_rows(spark):
    answers, subs, dim = silver_frames(spark)
    rows = {r["landing_id"]: r.asDict() for r in gold.gold_leads(answers, subs, dim).collect()}
    assert set(rows) == {"L2", "L3", "L6", "L7"}
    assert rows["L2"]["phone"] == "15550000001" and rows["L2"]["city"] == "San Jose"
    assert rows["L2"]["country_final"] == "Peru" and rows["L2"]["annual_income"] == "50000.0"
    assert rows["L3"]["city"] == "Winston-salem" and rows["L3"]["annual_income"] == "1.2345678E7"
    assert rows["L3"]["country_final"] == "Europe" and rows["L3"]["available_funding"] == "savings"
    assert rows["L7"]["name"] == "" and rows["L7"]["email"] == "ed@example.com"
    assert rows["L6"]["name"] == "Di" and rows["L6"]["email"] is None


def test_gold_columns_order_and_case_unique(spark):
    answers, subs, dim = silver_frames(spark)
    cols = gold.gold_leads(answers, subs, dim).columns
    assert cols[0] == "landing_id" and cols[-1] == "country_final"
    assert len({c.lower() for c in cols}) == len(cols)
    assert cols[-8:-1] == ["landed_at_ts", "submitted_at_ts", "ingested_at_ts", "typeform_source",
                           "utm_source", "utm_medium", "utm_campaign"]


def test_pivot_takes_first_non_null_value(spark):
    rows = [("L", "r", "q", "text", None, 0), ("L", "r", "q", "text", "early", 1),
            ("L", "r", "q", "text", "late", 2), ("M", None, "q", "text", "x", 0),
            ("N", "r", "q", "text", None, 0)]
    answers = spark.createDataFrame(rows, "landing_id string, question_ref string, question_id string, "
                                          "answer_type string, answer_value string, answer_pos int")
    got = {r["landing_id"]: r["r"] for r in gold.pivot_answers(answers).collect()}
    assert got == {"L": "early", "M": None, "N": None}


def test_column_names_suffix_ignoring_case():
    names = gold.assign_column_names([("a", 5, "name"), ("b", 3, "Name"), ("c", 3, "name"),
                                      ("d", 1, "landing_id"), ("e", 9, "name_2")])
    assert names == {"e": "name_2", "a": "name", "b": "Name_3", "c": "name_4", "d": "landing_id_2"}


def test_missing_label_columns_are_added(spark):
    answers, subs, _ = silver_frames(spark)
    only_names = answers.where("question_ref = 'r01'")
    wide = gold.wide_responses(only_names, subs, [("r01", "name")])
    cleaned = gold.clean_leads(wide)
    for c in ("email", "phone", "city", "country_final"):
        assert c in cleaned.columns
    assert cleaned.where(F.col("country_final").isNotNull()).count() == 0


def test_latest_per_contact_ties_and_nulls(spark):
    rows = [("e", "p", "A", "2025-01-01 00:00:00", None), ("e", "p", "B", "2025-01-01 00:00:00", None),
            ("e", "p", "C", None, None), (None, None, "D", None, None), (None, None, "E", "2024-01-01 00:00:00", None)]
    df = spark.createDataFrame(rows, "email string, phone string, landing_id string, s string, i string") \
        .select("email", "phone", "landing_id", F.to_timestamp("s").alias("submitted_at_ts"),
                F.to_timestamp("i").alias("ingested_at_ts"))
    got = {(r["email"], r["phone"]): (r["landing_id"], r["responses"])
           for r in gold.latest_per_contact(df).collect()}
    assert got == {("e", "p"): ("B", 3), (None, None): ("E", 2)}
    assert gold.latest_per_contact(df, keep_anonymous=True).count() == 3


def test_gold_ignores_input_order_and_partitioning(spark):
    answers, subs, dim = silver_frames(spark)
    a = sorted(map(tuple, gold.gold_leads(answers, subs, dim).collect()))
    b = sorted(map(tuple, gold.gold_leads(answers.repartition(5).orderBy(F.rand(7)), subs.repartition(3), dim).collect()))
    assert a == b


def test_silver_plans_have_no_python_and_no_shuffle(spark):
    answers, subs, dim = silver_frames(spark)
    for df in (answers, subs, dim):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "Exchange" not in plan


def test_latest_per_group_is_one_aggregate(spark):
    df = spark.range(100).select((F.col("id") % 3).alias("k"), F.col("id").alias("v"), F.lit("x").alias("w"))
    out = latest_per_group(df, ["k"], ["v"])
    assert sorted(r["v"] for r in out.collect()) == [97, 98, 99]
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan


def test_answers_are_shuffled_once_and_unsorted(spark, scratch):
    from formlake.operators.gold import answers_by_response

    rows = [("L1", "q", "r1", "text", "b", 1), ("L1", "q", "r1", "text", "a", 0), ("L1", "q", None, "text", "x", 2),
            (None, "q", "r1", "text", None, 0), (None, "q", "r2", "text", "z", 0)]
    spark.createDataFrame(rows, schemas.ANSWERS_FACT).write.parquet(f"{scratch}/answers")
    maps = answers_by_response(spark.read.parquet(f"{scratch}/answers"))
    known = maps._jdf.queryExecution().executedPlan().toString().split("isnotnull(landing_id")[0]
    assert known.count("Exchange hashpartitioning") == 1
    assert {r[0]: r[1] for r in maps.collect()} == {"L1": {"r1": "a"}, None: {"r1": None, "r2": "z"}}
