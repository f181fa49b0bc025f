"""Rules that only unusual rows show. All rows are made up."""

import pytest
from pyspark.sql import functions as F

from formlake import functions as fx
from formlake.functions.urls import decode_param
from formlake.operators import contacts, gold, quality, scoring
from formlake.operators.graph import connected_components
from formlake.sources.tables import if_present


def test_answers_followed_by_other_text_are_invalid(spark):
    texts = {'[{"text":"a"}]': 1, '[{"text":"a"}] junk': None, '[{"text":"a"}],[{"text":"b"}]': None, '{"text":"a"}': 1, '{"text":"a"} x': None,
             '"[{""text"":""a""}]"': 1, "[]": 0, '\t[{"text":"a"}]': 1, '\n{"text":"a"}': 1, "null": None, '[{"text":"a"}]] x': None,
             '{"text":"a"},{"text":"b"}': None, '[{"text":"a"}, null]': 2, '[{"text":"a"}': None, "": None, None: None}
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.n for r in rows.select("i", F.size(fx.parse_answers(F.col("t"))).alias("n")).collect()}
    assert [None if got[i] in (None, -1) else got[i] for i in range(len(texts))] == list(texts.values())


def test_malformed_escapes_give_null(spark):
    texts = {"a+b%20c": "a b c", "%C3%A9": "é", "%E9": None, "%+1": None, "%": None, "x�%ef%bf%bd": "x��", "": "", None: None}
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    assert [r.d for r in rows.orderBy("i").select(decode_param(F.col("t")).alias("d")).collect()] == list(texts.values())


def test_more_questions_than_a_pivot_allows(spark):
    answers = spark.range(10_050).selectExpr("'r' landing_id", "concat('q', id) question_ref", "0 answer_pos", "'v' answer_value")
    labels = spark.createDataFrame([("q1", "city")], "question_ref string, label string")
    names = gold.gold_column_names(answers, labels)
    assert names.count() == 10_050 and len(gold.answered_refs(answers)) == 10_050


def test_long_chain_is_one_component(spark):
    edges = spark.range(300).selectExpr("id a", "id + 1 b").unionByName(spark.createDataFrame([(900, 901), (5, 5), (7, None)], "a long, b long"))
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {**dict.fromkeys(range(301), 0), 900: 900, 901: 900}


def test_contacts_linked_by_a_chain(spark):
    # Response i shares its email with one neighbour and its phone with the other.
    rows = [(f"r{i:03}", f"u{i // 2}@x.example", f"+1555{(i + 1) // 2:07}") for i in range(300)] + [("s", None, None)]
    got = contacts.contact_identity_components(spark.createDataFrame(rows, "landing_id string, email string, phone string")).collect()
    assert {(r.component_id, r.component_size) for r in got} == {("r000", 300), ("s", 1)} and len(got) == 301


def test_missing_answer_is_named_once(spark):
    bronze = spark.createDataFrame([("r", '{"referer":"https://f.example/to/bbb"}'), ("r", '{"referer":"https://f.example/to/aaa"}')], "landing_id string, metadata string")
    questions = spark.createDataFrame([("aaa", "q", "True"), ("bbb", "q", "True")], "form_id string, question_ref string, question_required string")
    answers = spark.createDataFrame([], "landing_id string, question_ref string")
    assert [tuple(r) for r in quality.missing_required_answers(bronze, answers, questions).collect()] == [("r", "aaa", "q")]


def test_answers_without_words_have_no_topic(spark):
    texts = spark.createDataFrame([("apple pear",), ("rare",), ("ox",), ("!!!",), ("the",), (" ",)], "text string")
    assert scoring.free_text_topics(texts, k=2).agg(F.sum("answers")).first()[0] == 3


def test_only_a_missing_path_is_no_table(spark, scratch):
    assert if_present(lambda: spark.read.parquet(f"{scratch}/none")) is None
    with pytest.raises(Exception, match="UNRESOLVED_COLUMN"):
        if_present(lambda: spark.range(1).select("x"))


def test_components_with_stored_minima(spark, monkeypatch):
    monkeypatch.setattr("formlake.operators.graph.MANY_EDGES", 0)
    edges = spark.createDataFrame([(5, 4), (4, 9), (1, 2), (2, 2), (None, 3), *((7, i) for i in range(20, 40))], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {4: 4, 5: 4, 9: 4, 1: 1, 2: 1, 7: 7, **{i: 7 for i in range(20, 40)}}
