"""Digest trees over documents, against plain Python. All rows are made up."""

import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from formlake.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, digest string, grp string, at long"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row, text):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*row[:4], text)))


def tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest("".join(levels[-1][i:i + 3])) for i in range(0, len(levels[-1]), 3)])
    return levels


def path(levels, at):
    out = []
    for level in levels[:-1]:
        first = at // 3 * 3
        run = level[first:first + 3]
        out.append(("".join(run[:at - first]), "".join(run[at - first + 1:])))
        at //= 3
    return out


def expected(rows, altered):
    sources = defaultdict(list)
    for row in rows:
        sources[row[1]].append(row)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    for name in names:
        sources[name].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(r, r[4])))
    trees = {name: tree([leaf(r, r[4]) for r in sources[name]]) for name in names}
    top = tree([trees[name][-1][0] for name in names])
    for k, name in enumerate(names):
        for i, row in enumerate(sources[name]):
            steps = path(trees[name], i) + path(top, k)
            folded = leaf(row, altered(row[4]))
            for before, after in steps:
                folded = digest(before + folded + after)
            yield (row[0], leaf(row, row[4]), trees[name][-1][0], top[-1][0], digest("".join(map("".join, steps))), folded, folded == top[-1][0])


@pytest.mark.parametrize("height", [1, 2, 8])
def test_every_document_is_proved(spark, height):
    # With small blocks, paths cross several of them.
    hot = [(i, "hot", "en", i, f"text {i}" + "\n" * (i % 2), "x", "y", 1) for i in range(40)]
    rows = [*hot, (1, None, None, None, None, "x", "y", 1), (2, None, "de", 0, "", "x", "y", 1), (7, "é", "fr", 5, "a\nb" * 50_000, "x", "y", 1),
            (None, "", "en", 1, "no id", "x", "y", 1), (9, "=", "en", 1, "\n", "x", "y", 1), (9, "=", "en", 1, "\n", "x", "y", 1)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    checked = manifest.check_documents(docs, {"text": F.replace("text", F.lit("\n"), F.lit(""))}, height=height)
    assert Counter(map(tuple, checked.collect())) == Counter(expected(rows, lambda t: t and t.replace("\n", "")))


def test_unchanged_and_missing_documents(spark):
    docs = spark.createDataFrame([(1, "a", "en", 1, "t", "x", "y", 1)], SCHEMA)
    only = manifest.check_documents(docs).first()
    assert only.leaf == only.subroot == only.root == only.folded_root and only.verified and only.proof_sha256 == digest("")
    assert manifest.check_documents(docs.limit(0)).count() == 0
