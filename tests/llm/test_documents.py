"""Document operators on small odd tables, against plain Python."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest

from formlake.llm import exact_dedup, licenses, line_dedup, mixing, ngram_join, packing, quality, substring_dedup
from formlake.llm.tokens import default_tokenizer, load

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, doc string, row string, node long, _maybe boolean, tag string"


def word(i):
    """A made-up word for a number."""
    return "w" + "".join(chr(97 + int(c)) for c in str(i))


def passage(start, n):
    return " ".join(word(i) for i in range(start, start + n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, shared passages, odd white space."""
    base = passage(0, 200)
    near = base.split()
    near[100] = "changed"
    lines = "\n".join(passage(1000 + 10 * i, 8) for i in range(6))
    return [
        base, base, " ".join(near), base.upper(), None, "", " \n\t ", "one", "one", "two words", "Two Words",
        passage(500, 60) + " " + passage(100, 30), passage(100, 30), lines, "intro\n" + lines + "\n\nend", lines + "\n" + lines,
        "é x " * 40, "same " * 300, "a" * 70_000, "a" * 70_000 + "b", "long " + passage(10_000, 30_000), "\x1c x\x85y",
        "Released under the MIT License.", "tail\\", "# $ % " * 20,
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, ["en", "de", None][i % 3], ["b", "a", None, "c"][i % 4], len(t or ""), "x", "y", 1, True, "z") for i, t in enumerate(texts)]
    rows.append(rows[0])  # a row that stands twice
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(docs, texts):
    groups = defaultdict(list)
    for i, t in [*enumerate(texts), (0, texts[0])]:
        groups[t or ""].append(i)
    got = exact_dedup.exact_duplicates(docs).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == Counter(
        (i, max(v), len(v), hashlib.sha256(t.encode()).hexdigest()) for t, v in groups.items() for i in v)
    assert sum(r.kept for r in got) == len(groups)


def test_one_of_repeated_rows_stays(spark):
    rows = spark.createDataFrame([(5, "x"), (5, "x"), (None, "x"), (None, None)], "doc_id long, text string")
    assert Counter((r.doc_id, r.keep_id, r.kept) for r in exact_dedup.exact_duplicates(rows).collect()) == Counter(
        [(5, 5, True), (5, 5, False), (None, 5, False), (None, None, True)])


def test_near_duplicates(docs, texts):
    def grams(t):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())
    sets = [grams(t) for t in texts]
    component = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    got = {tuple(r) for r in ngram_join.similar_documents(docs).collect()}
    assert got == {(i, len(s), component[i]) for i, s in enumerate(sets)}
    left = ngram_join.keep_one_of_similar(docs)
    assert left.columns == docs.columns
    assert Counter(r.doc_id for r in left.collect()) == Counter(set(component))


def test_near_duplicates_with_repeated_ids(spark):
    # Made-up texts: id 2 has a copy and a text of its own, id 3 two near copies.
    a, b, c = passage(0, 60), passage(100, 60), passage(200, 60)
    rows = [(1, a), (2, a), (2, b), (3, c), (3, c + " end"), (None, a)]
    left = [tuple(r) for r in ngram_join.keep_one_of_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert len(left) == 3 and {(1, a), (2, b)} < set(left) and {i for i, _ in left} == {1, 2, 3}


def test_trie_links_finds_every_class():
    import numpy as np
    rng = np.random.default_rng(1)
    sets = []
    for _ in range(12):
        core = rng.integers(0, 1 << 40, 60).astype(np.uint64)
        sets += [np.unique(np.r_[core[rng.random(60) < 0.93], rng.integers(0, 1 << 40, 2).astype(np.uint64)]) for _ in range(5)]

    def classes(links):
        label = list(range(len(sets)))
        for a, b in links:
            label = [label[a] if x == label[b] else x for x in label]
        return {tuple(i for i, x in enumerate(label) if x == y) for y in label}
    able = ngram_join.may_link(np.array(list(map(len, sets))), np.arange(60), list(map(ngram_join.parity_bits, sets)))
    every = [(i, j) for i in range(60) for j in range(i) if 100 * len(np.intersect1d(sets[i], sets[j])) >= 80 * len(np.union1d(sets[i], sets[j]))]
    assert classes(ngram_join.trie_links(sets, np.arange(60))) == classes(every)
    assert all(able[i] and able[j] for i, j in every)


def test_repeated_passages(docs, texts):
    first = {}
    words = [WORD.findall(t or "") for t in texts]
    for i, own in enumerate(words):
        for k in range(len(own) - 12):
            first.setdefault(tuple(own[k:k + 13]), i)
    expected = set()
    for i, own in enumerate(words):
        gone = {k + j for k in range(len(own) - 12) if first[tuple(own[k:k + 13])] < i for j in range(13)}
        expected.add((i, len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone)))
    assert {tuple(r) for r in substring_dedup.drop_repeated_passages(docs).collect()} == expected


@pytest.mark.parametrize("depth", [1, 3, 4])
def test_repeated_lines(docs, texts, depth):
    seen, expected = set(), {}
    for i, t in enumerate(texts):
        lines = (t or "").split("\n")
        full = [k for k, x in enumerate(lines) if WORD.search(x)]
        gone = set()
        for size in range(1, depth + 1):
            for k in range(len(full) - size + 1):
                run = tuple(lines[x] for x in full[k:k + size])
                if run in seen and (size == depth or len(WORD.findall("\n".join(run))) >= 50):
                    gone.update(full[k:k + size])
                seen.add(run)
        expected[i] = (None if t is None else "\n".join(x for k, x in enumerate(lines) if k not in gone), len(gone))
    left = line_dedup.drop_repeated_lines(docs, depth)
    assert left.columns == [*docs.columns, "n_lines_removed"]
    rows = left.collect()
    assert len(rows) == len(texts) + 1 and {r.doc_id: (r.text, r.n_lines_removed) for r in rows} == expected


def test_long_repeats_of_few_lines(spark):
    # Made-up lines: runs of one to three lines with 50 or more words, and shorter ones that stay.
    one, two, three = passage(0, 50), [passage(100, 25), passage(200, 25)], [passage(300, 20), passage(400, 20), passage(500, 20)]
    han, short = "".join(map(chr, range(0x4E00, 0x4E32))), [passage(600, 24), passage(700, 25)]
    runs = [[one], two, three, [han], short, [one, "tail"]]
    rows = [(i, "\n".join([f"start {i}", *run, f"end {i}"])) for i, run in enumerate(runs + runs)]
    left = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), 4)
    assert [r.n_lines_removed for r in left.orderBy("doc_id").collect()] == [0, 0, 0, 0, 0, 1, 1, 2, 3, 1, 0, 2]


def test_quality_counts(docs, texts):
    def count(t):
        words, lines = WORD.findall(t or ""), [x for x in (t or "").split("\n") if WORD.search(x)]
        times = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        covered = {i + j for i in range(len(words) - 4) if times[tuple(words[i:i + 5])] > 1 for j in range(5)}
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)), len(covered))
    got = quality.apply_quality_rules(docs).collect()
    assert {(r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got} == {(i, *count(t)) for i, t in enumerate(texts)}
    assert all(r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words) for r in got)
    assert not any(r.kept and r.base_failed for r in got)
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {r.doc_id for r in got if r.kept}


def test_limits_follow_their_group(spark):
    # Made-up texts: symbols are usual in source "code" and rare in "prose".
    rows = [(i, passage(50 * i, 30) + (" {} | x |" if s == "code" else " end"), "en", s) for i, s in enumerate(["code", "prose"] * 150)]
    rows += [(1000 + i, passage(50_000, 30) + " | | | | | | | | |", "en", "prose") for i in range(2)]
    got = quality.apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert {r.doc_id for r in got if not r.kept} == {1000, 1001}


def test_limits_differ_where_the_sketches_do(spark):
    # Made-up texts: words are twice as long in one source; a third has few documents.
    def text(size):
        return " ".join(chr(97 + j) * (size + j % 2) for j in range(21))
    rows = [(i, text(n), "en", s) for i, (s, n) in enumerate([("short", 4), ("long", 8)] * 200 + [("few", 4)] * 3)]
    rows += [(1000, text(20), "en", "short"), (1001, text(20), "en", "few")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = quality.apply_quality_rules(frame).collect()
    limits = {r.source: r.max_word_length for r in got}
    # A few documents say little, so their limit is nearly that of all English ones.
    assert limits["short"] < limits["long"] < limits["few"]
    assert [r.doc_id for r in got if not r.kept] == [1000]


def test_many_notices_in_a_long_text():
    found = licenses.scan_text("Released under the MIT License. CC BY NC! " * 100_000)
    assert found[:4] == (800_000, 200_000, 1, 799_997)


def test_sketch_merges_and_is_close(spark):
    values = spark.range(1, 10_001).selectExpr("id % 7 part", "cast(id as double) v")
    parts = quality.sketch(values, ["part"], "v")
    row = quality.quantiles(parts.selectExpr("1 one", "bucket", "n"), ["one"], q=0.25, r=0.75).first()
    assert row.total == 10_000 and abs(row.q / 2500 - 1) < 0.02 and abs(row.r / 7500 - 1) < 0.02


def test_mix_meets_targets(spark):
    # Made-up documents; source "a" holds most of them.
    rows = [(i, "x " * (1 + i * 37 % 90), "a" if i % 4 else ["b", "c", None][i % 3]) for i in range(12_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_sources(docs).toPandas()
    by = got.groupby("source", dropna=False).agg(target=("target", "first"), size=("source_size", "first"), taken=("taken", "sum"))
    assert len(got) == len(rows) and ((by.taken - by.target).abs() <= 90).all()
    assert abs(by.target.sum() / (1.5 * by["size"].sum()) - 1) < 1e-9 and (by.target <= 2 * by["size"] + 1e-6).all()
    again = mixing.mix_sources(docs.repartition(7)).toPandas()
    assert got.sort_values("doc_id").taken.tolist() == again.sort_values("doc_id").taken.tolist()


def test_mix_keeps_columns(docs):
    mixed = mixing.take_mix(docs)
    copies = {r.doc_id: r.copies for r in mixing.mix_sources(docs).collect()}
    assert mixed.columns == docs.columns
    rows = Counter(r.doc_id for r in mixed.collect())
    assert rows[0] == 2 * copies.pop(0) and all(rows[i] == n for i, n in copies.items())


def test_packing(docs, texts):
    got = packing.pack_documents(docs, capacity=256).toPandas().sort_values(["doc_id", "piece"])
    tokenizer = load(default_tokenizer()).tokenizer
    for i, t in enumerate(texts):
        own = got[got.doc_id == i]
        if i:
            ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]
            assert b"".join(own.ids) == b"".join(x.to_bytes(4, "little") for x in ids)
            assert (own.start == 256 * own.piece).all() and (own.length[:-1] == 256).all()
    by = got.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    assert all((g.offset == g.length.cumsum() - g.length).all() and g.length.sum() <= 256 for _, g in by)
    assert len(by) <= -(-got.length.sum() // 256) + 1


def test_configurations_cover_each_length():
    counts = {1: 70_000, 7: 900, 300: 41, 999: 13, 1500: 8, 2048: 5}
    plan = packing.configurations(counts)
    got = Counter()
    for copies, config in plan:
        assert sum(n * k for n, k in config.items()) <= 2048
        got.update({n: copies * k for n, k in config.items()})
    assert dict(got) == counts


def test_license_scan(spark):
    # Made-up notices.
    found = {
        "Released under the MIT License.": ("mit", "mit", 1, 1, 1, True),
        "x Apache License, Version 2.0\ncc by-nc 4.0": ("apache-2,cc-by-nc", "apache-2,cc-by-nc", 2, 1, 6, False),
        "under the MIT license under the mit license": ("mit", "mit", 2, 0, 4, True),
        "// SPDX-License-Identifier: (MIT OR GPL-2.0-only) AND Apache-2.0 */": ("", "apache-2.0,gpl-2.0-only,mit", 0, None, None, True),
        "SPDX-License-Identifier: GPL-2.0-only WITH Classpath-exception-2.0": ("", "gpl-2.0-only", 0, None, None, False),
        "SPDX-License-Identifier: AND": ("", "", 0, None, None, None),
        "bunder the mit license": ("", "", 0, None, None, None),
    }
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*found, None, ""])], "doc_id long, text string")
    got = {r.doc_id: (r.base_labels, r.labels, r.n_base, r.first_word, r.last_word, r.permissive) for r in licenses.scan_licenses(docs).collect()}
    assert got == dict(enumerate([*found.values(), *[("", "", 0, None, None, None)] * 2]))


def test_empty_tables(empty):
    results = [exact_dedup.exact_duplicates, ngram_join.similar_documents, ngram_join.keep_one_of_similar, substring_dedup.drop_repeated_passages,
               line_dedup.drop_repeated_lines, quality.apply_quality_rules, quality.keep_good, mixing.mix_sources, mixing.take_mix,
               packing.pack_documents, licenses.scan_licenses]
    assert [f.__name__ for f in results if f(empty).count()] == []
