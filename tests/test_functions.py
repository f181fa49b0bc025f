import datetime as dt

import pytest
from pyspark.sql import functions as F

from formlake import functions as fx


def one_col(spark, values, expr, ddl="s string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr(F.col(df.columns[0]))).collect()]


TITLES = [
    ("What is your full name?", "name"), ("What is your email?", "email"),
    ("Best phone number?", "phone"), ("Are you a US citizen or resident?", "is_us_citizen"),
    ("Which region do you live in?", "region"), ("Which country do you live in?", "country"),
    ("If other, which country?", "country_other"), ("Which city do you live in?", "city"),
    ("What is your annual income?", "annual_income"), ("How much funding do you have?", "available_funding"),
    ("Which state?", "state"), ("Province or territory?", "province"),
    ("Preferred location?", "location"), ("Career or education?", "career_status"),
    ("Employment status?", "employment_status"), ("Were you referred?", "is_referred"),
    ("Congratulations!", "congratulations"), ("Name of your referrer?", "name"),
    ("Do you live in the United States?", "state"), ("What is your ethnicity?", "city"),
    ("Which plan do you prefer?", "is_referred"), ("Moving to another country?", "country_other"),
    ("Any notes? (a.b, c)", "Any notes? (a.b, c)"), (None, None),
]


def test_short_question_title_rules(spark):
    got = one_col(spark, [t for t, _ in TITLES], fx.short_question_title)
    assert got == [label for _, label in TITLES]


def test_clean_json_text(spark):
    got = one_col(spark, [None, "", "\t", " \n ", '""a""', '"[1]"', " [1] "], fx.clean_json_text)
    assert got == [None, None, None, None, "a", "[1]", " [1] "]


def test_event_timestamps(spark):
    values = ["2024-01-01T01:02:03Z", "2024-01-01T01:02:03+02:00", "2024-01-01T01:02:03.5Z",
              "bad", "", None, "2024-01-01 01:02:03", "2024-01-01T01:02:03", "2024-02-30T00:00:00Z"]
    got = one_col(spark, values, fx.parse_event_timestamp)
    assert got[:3] == [dt.datetime(2024, 1, 1, 1, 2, 3), dt.datetime(2023, 12, 31, 23, 2, 3),
                       dt.datetime(2024, 1, 1, 1, 2, 3, 500000)]
    assert got[3:] == [None] * 6


def test_ingest_timestamp_is_utc_whatever_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2025-01-02 00:00:07",)], "s string")
        micros = df.select(F.unix_micros(fx.parse_ingest_timestamp(F.col("s")))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert micros == int(dt.datetime(2025, 1, 2, 0, 0, 7, tzinfo=dt.timezone.utc).timestamp() * 1e6)


@pytest.mark.parametrize("url,expected", [
    ("https://f.example/to/x?s=a%20b+c", "a%20b+c"), ("https://f.example/to/x?s=", ""),
    ("https://f.example/to/x?s=1&s=2", "1"), ("https://f.example/to/x#s=1", None),
    ("https://f.example/to/x?S=1", None), ("https://f.example/to/x?s=a b", None),
    ("https://f.example/to/x?xs=1&s=3", "3"), (None, None),
])
def test_query_param(spark, url, expected):
    df = spark.createDataFrame([(url,)], "u string")
    assert df.select(fx.query_param(F.col("u"), "s")).first()[0] == expected


def test_metadata_single_quotes_and_unparseable(spark):
    values = ["{'referer': 'u'}", "{'referer': 'u', 'browser': None}", '{"referer": "v"}', None, "[]"]
    df = spark.createDataFrame([(v,) for v in values], "m string")
    rows = df.select(fx.parse_metadata(F.col("m"))["referer"], fx.metadata_is_unparseable(F.col("m"))).collect()
    assert [r[0] for r in rows] == ["u", None, "v", None, None]
    assert [r[1] for r in rows] == [False, True, False, False, True]


def test_answer_values(spark):
    docs = ['[{"date": "2025-01-01"}]', '[{"file_url": "https://x/f.pdf"}]',
            '[{"text": "t", "number": 5}]', '[{"choice": {"label": "l", "other": "o"}}]',
            '[{"choices": {"labels": ["a"]}}]', '[{"number": 12345678}]', '[{"number": 50000}]',
            '[{"boolean": false}]']
    df = spark.createDataFrame([(d,) for d in docs], "a string")
    got = [r[0] for r in df.select(fx.answer_value(fx.parse_answers(F.col("a"))[0])).collect()]
    assert got == ["2025-01-01", "https://x/f.pdf", "t", "l", None, "1.2345678E7", "50000.0", "false"]


def test_parse_answers_repairs_doubled_quotes_and_rejects_truncation(spark):
    docs = ['"[{""text"": ""a""}]"', '[{"text": "a"}, {"te', '{"text": "solo"}', "[]", "   "]
    df = spark.createDataFrame([(d,) for d in docs], "a string")
    got = [r[0] for r in df.select(fx.parse_answers(F.col("a"))).collect()]
    assert got[0][0]["text"] == "a"
    assert got[1] is None
    assert len(got[2]) == 1 and got[2][0]["text"] == "solo"
    assert got[3] == [] and got[4] is None


def test_city_phone_email_rules(spark):
    assert one_col(spark, ["winston-salem", "SAN  JOSE", None], fx.title_case_city) == \
        ["Winston-salem", "San  Jose", None]
    assert one_col(spark, ["+15550000001", "5550000003", "", None], fx.strip_phone_prefix) == \
        ["15550000001", "550000003", "", None]
    assert one_col(spark, ["  Ann@Example.COM ", "   ", None], fx.normalize_email) == \
        ["ann@example.com", None, None]
    assert one_col(spark, ["+1 (555) 010-0000", "n/a"], fx.phone_digits) == ["15550100000", None]
    assert one_col(spark, ["a@b@Mail.Example ", "nobody", "x@", None], fx.email_domain) == \
        ["mail.example", None, None, None]


def test_form_id_and_income(spark):
    urls = ["https://h.example/to/AbC123?x=1", "https://h.example/to/AbC123/", "https://h.example/x", "https://h/to/?a"]
    assert one_col(spark, urls, fx.form_id_from_referer) == ["AbC123", "AbC123", None, None]
    assert one_col(spark, [" 50000 ", "1e3", "-5", "abc", "NaN", "Infinity", None], fx.parse_income) == \
        [50000.0, 1000.0, -5.0, None, None, None, None]
