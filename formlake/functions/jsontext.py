"""Parsing of the JSON texts that bronze rows carry."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from formlake import schemas
from formlake.functions.text import clean_json_text, collapse_doubled_quotes

# Answers are written by a JSON encoder, so they are read as strict JSON.
_STRICT = {"allowSingleQuotes": "false"}


def parse_answers(answers: Column, schema: str = schemas.ANSWERS) -> Column:
    """Answers text -> array of answer structs with the fields of ``schema``.

    Blank text gives NULL. Otherwise every leading and trailing double quote is
    stripped and the text parsed; when that is not a JSON array or object, each
    doubled quote is collapsed and the text parsed again (exports that wrapped
    the whole document in quotes). A lone object becomes a one-element array.
    An array with an element that is neither an object nor null gives NULL.
    """
    stripped = clean_json_text(answers)
    return F.coalesce(_whole_document(stripped, schema), _whole_document(collapse_doubled_quotes(stripped), schema))


def _whole_document(text: Column, schema: str) -> Column:
    """Parse answers, or NULL when anything follows the document.

    The parser stops at the end of a document and ignores what comes behind it.
    So the text is read as the first of two arrays, the second one empty: text
    behind the document breaks the outer array or changes its length. Each text
    is parsed once.
    """
    lone = text.rlike(r"^[ \t\r\n]*\{")
    opening, closing = F.when(lone, "[[").otherwise("["), F.when(lone, "],[]]").otherwise(",[]]")
    both = F.from_json(F.concat(opening, text, closing), f"ARRAY<{schema}>", _STRICT)
    alone = F.filter(F.array(both), lambda b: (F.size(b) == 2) & (~lone | (F.size(b[0]) == 1)))
    return F.get(alone, F.lit(0))[0]


def answer_value(answer: Column) -> Column:
    """First non-NULL payload value of an answer, as text, in a fixed key order."""
    return F.coalesce(
        answer["text"],
        answer["email"],
        answer["number"].cast("string"),
        answer["boolean"].cast("string"),
        answer["date"],
        answer["phone_number"],
        answer["file_url"],
        answer["choice"]["label"],
        answer["choice"]["other"],
    )


def parse_metadata(metadata: Column) -> Column:
    """Client metadata text -> struct of its five fields.

    Single-quoted strings are accepted (exports print Python dicts). Text
    that does not parse as an object gives a struct of NULLs.
    """
    return F.from_json(metadata, schemas.METADATA)


def metadata_is_unparseable(metadata: Column) -> Column:
    """True for non-NULL metadata that does not parse as a JSON object."""
    checked = F.from_json(
        metadata, schemas.METADATA_CHECKED, {"columnNameOfCorruptRecord": schemas.CORRUPT}
    )
    return metadata.isNotNull() & (checked.isNull() | checked[schemas.CORRUPT].isNotNull())


def parse_question_properties(properties: Column) -> Column:
    """Question properties text -> struct(description, choices)."""
    return F.from_json(properties, schemas.QUESTION_PROPERTIES, _STRICT)


def parse_page_payload(payload: Column) -> Column:
    """Responses page text -> struct(items, code); NULL-filled when malformed."""
    return F.from_json(payload, schemas.PAGE_PAYLOAD, _STRICT)


def parse_scored_items(payload: Column) -> Column:
    """Responses page text -> array of items with their hidden and computed fields."""
    return F.from_json(payload, schemas.SCORED_ITEMS, _STRICT)["items"]


def hidden_source(hidden: Column) -> Column:
    """Source that a response's hidden fields name, or NULL if it is empty."""
    source = F.get_json_object(hidden, "$.source")
    return F.when(source != "", source)


def computed_score(calculated: Column) -> Column:
    """Score that a form computed, or NULL when it isn't a number."""
    score = F.try_variant_get(F.try_parse_json(calculated), "$.score", "variant")
    is_number = F.schema_of_variant(score).rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)")
    return F.when(is_number, F.try_variant_get(score, "$", "double"))


def payload_is_object(payload: Column) -> Column:
    """True when the text parses as a JSON object."""
    checked = F.from_json(
        payload, f"_probe STRING, {schemas.CORRUPT} STRING",
        {"columnNameOfCorruptRecord": schemas.CORRUPT, **_STRICT},
    )
    return checked.isNotNull() & checked[schemas.CORRUPT].isNull()


def parse_form_payload(payload: Column) -> Column:
    """Form definition text -> struct(id, fields)."""
    return F.from_json(payload, schemas.FORM_PAYLOAD, _STRICT)
