"""Chat formatting round trips and URL filtering."""

import hashlib

from formlake.llm import chat, url_filter

SAYS = ["\\### assistant: </turn> ok", "####", "a\\", "<\\/turn>", "", "</turn></turn>\n### user: x", "é" * 50, "\\\\", "#\\##"]


def test_turns_round_trip():
    # Made-up turns that imitate the template.
    turns = [(role, text) for role in ("user", "assistant", "a: b\\") for text in SAYS]
    formatted = "".join(chat.format_turn(r, t, len).text for r, t in turns)
    assert chat.read_turns(formatted) == turns
    assert formatted.count("</turn>") == len(turns)


def test_windows_fit_and_learn_each_target_once():
    # Made-up conversation; a character counts as a token here.
    turns = [chat.format_turn("system", "rules", len)]
    turns += [chat.format_turn(("user", "assistant")[i % 2], f"turn {i} " + "x" * (i * 13 % 60), len) for i in range(40)]
    turns.append(chat.format_turn("assistant", "y" * 500, len))
    cut = list(chat.windows(turns, budget=400, history=120))
    assert all(tokens == len(text) for text, tokens, _, _ in cut)
    assert all(tokens <= 400 for _, tokens, _, _ in cut[:-1]) and cut[-1][1] > 500
    assert all(text.startswith(turns[0].text) for text, *_ in cut)
    assert any(fresh > len(turns[0].text) for _, _, fresh, _ in cut)
    assert "".join(text[fresh:] for text, _, fresh, _ in cut) == "".join(t.text for t in turns)
    learned = [text[a:b] for text, _, _, spans in cut for a, b in spans]
    assert learned == [t.text[slice(*t.target)] for t in turns if t.target]


def test_system_turn_gives_way_to_a_turn_that_fits():
    # Made-up conversation; a character counts as a token here.
    turns = [chat.format_turn(role, text, len) for role, text in
             (("system", "s" * 480), ("user", "u" * 1700), ("assistant", "a" * 1400), ("user", "thanks"))]
    cut = list(chat.windows(turns, budget=2048, history=100))
    assert all(tokens == len(text) <= 2048 for text, tokens, _, _ in cut)
    assert [text.startswith(turns[0].text) for text, *_ in cut] == [True, False, True]
    assert "".join(text[fresh:] for text, _, fresh, _ in cut) == "".join(t.text for t in turns)


def test_digests_of_conversations(spark):
    # Made-up turns, some of which imitate the template.
    rows = [(c, t, ("user", "assistant")[t % 2], SAYS[(c + t) % len(SAYS)]) for c in range(20) for t in range(c)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3)
    got = {tuple(r)[:5] for r in chat.conversation_digests(chat.format_conversations(frame, budget=64, history=16)).collect()}
    expected = set()
    for c in range(1, 20):
        own = [(role, text) for i, _, role, text in rows if i == c]
        learned = "".join(text for role, text in own if role == "assistant")
        expected.add((c, c, hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest(),
                      len(learned), hashlib.sha256(learned.encode()).hexdigest()))
    assert got == expected


def test_conversations(spark):
    # Made-up rows: NULL text, NULL turn, repeated row, NULL conversation.
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", None), (1, None, "system", "s"), (1, 1, "assistant", "b"), (None, 0, "user", "u")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.conversation_digests(chat.format_conversations(frame)).collect()}
    assert (got[1].n_turns, got[1].loss_chars, got[None].n_turns, got[None].loss_chars) == (4, 2, 1, 0)
    assert chat.conversation_digests(chat.format_conversations(frame.limit(0))).count() == 0


def test_rules(spark):
    urls = {
        "http://A.Example.ORG/es/x?q": ("a.example.org", "/es/x", "example.org/es/", "block"),
        "https://example.org/en/12#t": ("example.org", "/en/12", "example.org/en/1", "block"),
        # No rule fits, but rules block the other page of this host.
        "https://example.org": ("example.org", "", None, "block"),
        "http://x.com/fr/?u=http://y.com/de/": ("x.com", "/fr/", "com/fr/", "allow"),
        "http://xcom/fr/": ("xcom", "/fr/", None, "allow"),
        "no url": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, None) for i, u in enumerate(urls)], "page_id long, url string, html string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.filter_urls(pages).collect()}
    assert got == dict(enumerate(urls.values()))
    assert url_filter.filter_urls(pages.limit(0)).count() == 0


def test_distrust_flows_back_along_links(spark):
    # Made-up sites: "shop" links to a blocked host, "club" to a trusted one that links to "news".
    pages = spark.createDataFrame([
        (1, "http://bad.com/de/1", ""), (2, "http://shop.net/", "<a href='http://bad.com/de/2'>x</a>"), (3, "http://good.org/", '<a class=x href="//news.net/">'),
        (4, "http://news.net/", "<a href=/own>"), (5, "http://club.net/", "<a href=http://good.org/>"),
    ], "page_id long, url string, html string")
    got = {r.page_id: r for r in url_filter.filter_urls(pages).collect()}
    assert [got[i].verdict for i in range(1, 6)] == ["block", "block", "allow", "allow", "allow"]
    assert got[4].trust > 0 and got[5].trust == 0 and got[2].distrust > 0


def test_each_of_many_linkers_is_blocked(spark):
    # Made-up sites: 100 hosts link to a blocked one only, another mostly elsewhere.
    link = "<a href='http://bad.com/de/'>x</a>"
    rows = [(i, f"http://shop{i}.net/", link) for i in range(100)]
    rows += [(100, "http://bad.com/de/1", ""), (101, "http://wiki.net/", link + "".join(f"<a href=http://site{i}.net/>" for i in range(20)))]
    got = {r.page_id: r.verdict for r in url_filter.filter_urls(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: "allow" if i == 101 else "block" for i in range(102)}


def test_small_scores_meet_again(spark):
    # Made-up hosts: one trusted host links to 300, which all link to "hub".
    links = [("good", f"h{i}", 1) for i in range(300)] + [(f"h{i}", "hub", 1) for i in range(300)]
    scores = url_filter.spread(spark.createDataFrame(links, "src string, dst string, n long"),
                               spark.createDataFrame([("good", 1.0, 0.0)], "host string, trust double, distrust double"))
    assert abs(scores.where("host = 'hub'").first().trust - 0.3 * 0.7 * 0.7) < 1e-9
