"""A hand-sized form: ten questions and seven responses with known results.

All names, emails and phone numbers are made up for the tests.
"""

import json

TITLES = {
    "r01": ("What is your full name?", "short_text"),
    "r02": ("What is your email?", "email"),
    "r03": ("Best phone number?", "phone_number"),
    "r04": ("Are you a US citizen or resident?", "yes_no"),
    "r05": ("Which region do you live in?", "choice"),
    "r06": ("Which country do you live in?", "choice"),
    "r07": ("If other, which country?", "short_text"),
    "r08": ("Which city do you live in?", "short_text"),
    "r09": ("What is your annual income?", "number"),
    "r10": ("How much funding do you have?", "choice"),
}
PAYLOAD_KEY = {
    "r01": "text", "r02": "email", "r03": "phone_number", "r04": "boolean", "r05": "choice.label",
    "r06": "choice.label", "r07": "text", "r08": "text", "r09": "number", "r10": "choice.other",
}


def question_rows():
    rows = []
    for ref, (title, qtype) in TITLES.items():
        props = '{"description": "Legal name"}' if ref == "r01" else "{}"
        required = "True" if ref in ("r01", "r02", "r03") else "False"
        rows.append(("q" + ref[1:], title, ref, props, required, qtype))
    return rows


def answer(ref, value):
    key = PAYLOAD_KEY[ref]
    obj = {"field": {"id": "q" + ref[1:], "type": TITLES[ref][1], "ref": ref}, "type": key.split(".")[0]}
    if "." in key:
        outer, inner = key.split(".")
        obj[outer] = {inner: value}
    else:
        obj[key] = value
    return obj


RESPONSES = [
    ("L1", "10:00", "?utm_source=search",
     [("r01", "Ann"), ("r02", "ann@example.com"), ("r03", "+15550000001"), ("r06", "Canada"), ("r08", "new york")]),
    ("L2", "12:00", "?utm_source=news&utm_medium=email&utm_campaign=spring%20sale",
     [("r01", "Ann"), ("r02", "ann@example.com"), ("r03", "+15550000001"), ("r04", True), ("r05", "Americas"),
      ("r07", "Peru"), ("r08", "SAN JOSE"), ("r09", 50000)]),
    ("L3", "11:00", "?typeform-source=blog.example",
     [("r02", "bo@example.com"), ("r03", "5550000003"), ("r05", "Europe"), ("r08", "winston-salem"),
      ("r09", 12345678), ("r10", "savings")]),
    ("L4", "11:30", "", []),
    ("L5", "13:00", "", [("r01", "Cy")]),
    ("L6", "14:00", "", [("r01", "Di")]),
    ("L7", "15:00", "", [("r01", ""), ("r02", "ed@example.com")]),
]


def _minus_five(hhmm):
    h, m = map(int, hhmm.split(":"))
    total = h * 60 + m - 5
    return f"{total // 60:02d}:{total % 60:02d}"


def response_rows():
    rows = []
    for lid, at, query, answers in RESPONSES:
        meta = "{'platform': 'mobile', 'referer': 'https://forms.example/f1" + query + "'}"
        rows.append((
            lid, f"2025-03-23T{_minus_five(at)}:00Z", f"2025-03-23T{at}:00Z", "2025-03-24 00:00:05",
            meta, json.dumps([answer(r, v) for r, v in answers]),
        ))
    return rows


def frames(spark):
    from formlake import schemas

    bronze = spark.createDataFrame(response_rows(), schemas.BRONZE_RESPONSES)
    questions = spark.createDataFrame(question_rows(), schemas.BRONZE_QUESTIONS)
    return bronze, questions
