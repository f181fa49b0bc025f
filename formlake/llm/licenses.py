"""License scan: notice phrases, identifier tags and licence expressions."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrases whose every place is counted, with their labels.
NOTICES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Further phrases that add a label.
MENTIONS = {
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "bsd 2 clause license": "bsd",
    "bsd 3 clause license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge to any person": "mit",
    "boost software license": "bsl-1.0",
    "creative commons attribution noncommercial": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "all rights reserved": "all-rights-reserved",
}
TAG = "spdx license identifier"
#: Identifiers that allow reuse in any product, compared in lower case.
PERMISSIVE = frozenset({
    "0bsd", "apache-2", "apache-2.0", "bsd", "bsd-2-clause", "bsd-3-clause", "bsl-1.0",
    "cc-by-4.0", "cc0-1.0", "isc", "mit", "unlicense", "zlib",
})

OUTPUT = ("doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
          "labels string, score double, expressions array<string>, permissive boolean")
_NORMAL = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))
_TAGGED = re.compile(r"SPDX-License-Identifier[ \t]*:[ \t]*([^\r\n]*)", re.IGNORECASE)
_TOKEN = re.compile(r"[()]|[A-Za-z0-9.+:-]+|\S")
_RANK = {"or": 1, "and": 2, "with": 3}


def postfix(expression: str) -> list[str]:
    """Order a licence expression's parts so that operators follow what they
    join (shunting-yard); ``with`` binds closest, then ``and``, then ``or``.

    Reading stops where the text no longer continues an expression, such as a
    comment's closing mark. Raises ValueError when no expression stands there.
    """
    out: list[str] = []
    held: list[str] = []
    operand = True
    for token in _TOKEN.findall(expression):
        word = token.lower()
        if operand and word == "(":
            held.append(word)
        elif operand and word not in _RANK and re.fullmatch(r"[a-z0-9][a-z0-9.+:-]*", word):
            out.append(word)
            operand = False
        elif not operand and word in _RANK:
            while held and held[-1] != "(" and _RANK[held[-1]] >= _RANK[word]:
                out.append(held.pop())
            held.append(word)
            operand = True
        elif not operand and word == ")" and "(" in held:
            while held[-1] != "(":
                out.append(held.pop())
            held.pop()
        else:
            break
    if operand or "(" in held:
        raise ValueError(f"not a licence expression: {expression[:80]!r}")
    return out + held[::-1]


def evaluate(parts: list[str]) -> tuple[set[str], bool]:
    """Identifiers in a postfix expression, and whether it leaves a permissive
    choice: one side of ``or`` is enough, ``and`` needs both, and an exception
    after ``with`` leaves its licence's answer as it is."""
    names: set[str] = set()
    stack: list[tuple[bool, str]] = []
    for part in parts:
        if part not in _RANK:
            stack.append((part in PERMISSIVE, part))
            continue
        (right, right_name), (left, left_name) = stack.pop(), stack.pop()
        names |= {x for x in (left_name, "" if part == "with" else right_name) if x}
        stack.append((left if part == "with" else left or right if part == "or" else left and right, ""))
    allowed, name = stack.pop()
    return names | ({name} if name else set()), allowed


@lru_cache(1)
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for base, phrases in ((True, NOTICES), (False, MENTIONS), (False, {TAG: ""})):
        for phrase, label in phrases.items():
            found.add_word(f" {phrase} ", (f" {phrase} ", label, base))
    found.make_automaton()
    return found


def scan_text(text: str) -> tuple:
    """All output columns but the id, for one text."""
    words = text.encode("utf-8", "surrogatepass").translate(_NORMAL).split(b" ")
    words = [w for w in words if w]
    line = f" {b' '.join(words).decode('latin-1')} "
    places, base, labels, tagged = [], set(), set(), False
    spaces, counted = 0, 0
    for end, (phrase, label, is_base) in _automaton().iter(line):
        if is_base:
            # Hits come in order of their ends, so each space is counted once.
            spaces, counted = spaces + line.count(" ", counted, end + 1), end + 1
            places.append(spaces - phrase.count(" "))
            base.add(label)
        elif label:
            labels.add(label)
        tagged |= not label
    expressions, allowed = [], []
    for found in _TAGGED.findall(text) if tagged else ():
        try:
            parts = postfix(found)
        except ValueError:
            continue
        names, free = evaluate(parts)
        labels |= names
        expressions.append(" ".join(parts))
        allowed.append(free)
    every = sorted(base | labels)
    free = all(allowed) if allowed else all(x in PERMISSIVE for x in every) if every else None
    score = 1.0 if expressions or base else 0.5 if labels else 0.0
    return (len(words), len(places), min(places, default=None), max(places, default=None),
            ",".join(sorted(base)), ",".join(every), score, expressions, free)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.list_(pa.string()), pa.bool_()]
    names = [part.split()[0] for part in OUTPUT.split(", ")]
    for batch in batches:
        rows = [scan_text(t.as_py() or "") for t in batch.column(1)]
        columns = zip(*rows, strict=True) if rows else [()] * len(kinds)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], names=names)


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find licence notices in whole texts, one row per input row, no shuffle.

    Words are runs of letters, digits and non-ASCII characters in lower case.
    One pass of an Aho-Corasick automaton finds all phrases at once; where the
    identifier tag occurs, the expression after it is parsed and evaluated.
    ``n_base, first_word, last_word`` are the number of places, the smallest
    and the largest start of the phrases in ``NOTICES``; ``labels`` adds those
    of ``MENTIONS`` and of expressions. ``score`` is 1 with a notice or a valid
    expression, 0.5 with a mention only, else 0. ``permissive`` is whether all
    that was found allows free reuse, NULL when nothing was found. A NULL or
    empty text has no words and no labels; a malformed expression is skipped.
    """
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")) \
        .mapInArrow(_scan, OUTPUT)
