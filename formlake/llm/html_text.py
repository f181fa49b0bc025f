"""Main text of web pages, by wrappers that are inferred for each host.

A page is read as a stream of tokens: containers opening and closing, and the
blocks of text between them. All streams of a host are aligned one after another
into one regular expression without alternatives: what repeats side by side
becomes a repeated group, what some pages lack an optional one, and texts become
slots. The expression is the host's wrapper. Slots are judged once per host by the
containers around them, and each page's text is read from the slots it fills.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formlake.llm.url_filter import url_host
from formlake.sources.sizing import broadcast_if_small

#: Longest group of neighbours that is recognised as repeated.
LONGEST_GROUP = 16
#: Hosts whose wrappers a task holds before it hands them on.
HOSTS_HELD = 10_000
#: Most wrappers that are broadcast.
BROADCAST_WRAPPERS = 20_000

# Tags that are part of a line of text, and blocks that need no end tag.
_INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong "
              "sub sup time tt u var wbr".split())
_PARAGRAPHS = set("p h1 h2 h3 h4 h5 h6".split())
_OPEN_ENDED = _PARAGRAPHS | set("li dt dd tr td th option tbody thead tfoot".split())
_VOID = set("area base col embed hr img input link meta param source track wbr br".split())
# Elements whose content is never text of the page.
_HIDDEN = "script|style|title|textarea|iframe"
# Containers, and words of their class or id, that stand for something beside the article.
_ASIDE_TAGS = set("nav header footer aside form menu dialog button select template noscript".split())
_ASIDE_WORDS = set("ad ads advert advertisement banner sponsor sponsored promo cookie cookies consent notice newsletter subscribe "
                   "popup modal sidebar menu nav navbar navigation breadcrumb breadcrumbs comment comments respond disqus share "
                   "sharing social related footer header masthead".split())
_MAIN = {"article", "main"}

_ATTRIBUTES = r"""(?:[^>"']|"[^"]*"|'[^']*')*+"""
_MARKUP = re.compile(rf"""<!--.*?(?:-->|\Z)|<(?P<hidden>{_HIDDEN})\b{_ATTRIBUTES}>.*?(?:</(?P=hidden)\s*>|\Z)"""
                     rf"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>{_ATTRIBUTES})>|<[!?/][^>]*>""", re.S | re.I)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)


def _container(tag: str, attributes: str) -> str:
    """A container's token: its tag, marked when it stands beside the article."""
    if tag in _MAIN or tag in ("html", "body"):
        return tag
    words = {w for value in _NAMED.findall(attributes) for w in re.split("[^a-z]+", value.lower())} if attributes else set()
    return f"{tag}!" if tag in _ASIDE_TAGS or words & _ASIDE_WORDS else tag


def read_page(page: str) -> tuple[list[str], list[str]]:
    """Tokens of a page and its blocks of text, one for each token ``#...``.

    Character references are decoded, and white space within a block becomes one space.
    """
    tokens, blocks, stack, block, at, name = [], [], [], [], 0, "body"

    def close_block() -> None:
        text = " ".join(html.unescape("".join(block)).split())
        block.clear()
        if text:
            tokens.append(f"#{name}")
            blocks.append(text)

    def close_container(depth: int) -> None:
        while len(stack) > depth:
            tokens.append(f"/{stack.pop()[1]}")

    for m in _MARKUP.finditer(page):
        block.append(page[at:m.start()])
        at, tag = m.end(), (m["tag"] or "").lower()
        if tag == "br":
            block.append(" ")
        if not tag or tag in _INLINE:
            continue
        close_block()
        name = tag
        if tag in _VOID:
            continue
        if m["end"]:
            open_at = max((i for i, (t, _) in enumerate(stack) if t == tag), default=None)
            if open_at is not None:
                close_container(open_at)
            name = stack[-1][0] if stack else "body"
            continue
        token = _container(tag, m["attributes"])
        if stack and (stack[-1][0] in _PARAGRAPHS or stack[-1][0] == tag in _OPEN_ENDED):
            close_container(len(stack) - 1)
        if tag not in _OPEN_ENDED or token.endswith("!"):
            stack.append((tag, token))
            tokens.append(token)
    block.append(page[at:])
    close_block()
    close_container(0)
    return tokens, blocks


# A wrapper is a tuple of items (mark, name, items within). The name is that of a
# text slot, of a container, or empty for a group of neighbours. The mark is that
# of a regular expression: "" once, "?" at most once, "+" or "*" several times.
# As containers are items with their content, a slot only takes texts that lie in
# the same containers.

def _mark(repeated: bool, optional: bool) -> str:
    return "*" if repeated and optional else "+" if repeated else "?" if optional else ""


def _key(item: tuple) -> tuple:
    return item[1], None if item[1] else item[2]


def _join_neighbours(items: Iterable[tuple]) -> tuple:
    """Neighbours of one name become one repeated item with the content of both."""
    out = []
    for item in items:
        if out and _key(out[-1]) == _key(item):
            mark = _mark(True, out[-1][0] in ("?", "*") and item[0] in ("?", "*"))
            out[-1] = mark, item[1], align(out[-1][2], item[2])
        else:
            out.append(item)
    return tuple(out)


def _fold_groups(items: tuple) -> tuple:
    """Groups of neighbours that stand several times side by side become one repeated group."""
    for size in range(2, LONGEST_GROUP + 1):
        out, i = [], 0
        while i < len(items):
            group, end = items[i:i + size], i + size
            while items[end:end + size] == group:
                end += size
            if end > i + size:
                out.append(("+", "", group))
                i = end
            else:
                out.append(items[i])
                i += 1
        items = tuple(out)
    return items


def wrapper_of(tokens: list[str]) -> tuple:
    """The wrapper of one page."""
    levels: list[list] = [[]]
    for token in tokens:
        if token[0] == "#":
            # A text slot may always hold several blocks.
            levels[-1].append(("+", token, ()))
        elif token[0] != "/":
            levels.append([])
        else:
            within = _fold_groups(_join_neighbours(levels.pop()))
            levels[-1].append(("", token[1:], within))
    return _fold_groups(_join_neighbours(levels[0]))


def align(a: tuple, b: tuple) -> tuple:
    """The wrapper of all that fits ``a`` or ``b``: items that only one of them
    has become optional, containers of both are aligned within."""
    if a == b:
        return a
    out = []
    for kind, i, j, k, m in SequenceMatcher(None, *(list(map(_key, x)) for x in (a, b)), autojunk=False).get_opcodes():
        if kind == "equal":
            for (p, name, x), (q, _, y) in zip(a[i:j], b[k:m], strict=True):
                marks = p + q
                out.append((_mark("+" in marks or "*" in marks, "?" in marks or "*" in marks), name, align(x, y)))
        else:
            out += [(_mark(mark in ("+", "*"), True), name, x) for mark, name, x in a[i:j] + b[k:m]]
    return _join_neighbours(out)


def _from_json(items: list) -> tuple:
    return tuple((mark, name, _from_json(within)) for mark, name, within in items)


class Wrapper:
    """A wrapper as a pattern over numbered tokens, with each slot judged."""

    def __init__(self, items: tuple):
        self.numbers: dict[str, str] = {}
        self.chains: list[tuple[str, ...]] = []
        # Groups take what they can and give nothing back, so matching takes linear time.
        self.pattern = regex.compile(self._pattern(items, ()))
        has_article = any(t in _MAIN for t in self.numbers)
        self.main = [i for i, chain in enumerate(self.chains, 1) if _is_main(chain, has_article)]

    def _number(self, token: str) -> str:
        return self.numbers.setdefault(token, chr(0x10000 + len(self.numbers)))

    def _pattern(self, items: tuple, chain: tuple[str, ...]) -> str:
        out = []
        for mark, name, within in items:
            if name.startswith("#"):
                self.chains.append(chain)
                part = f"({self._number(name)})"
            elif name:
                part = self._number(name) + self._pattern(within, (*chain, name)) + self._number(f"/{name}")
            else:
                part = self._pattern(within, chain)
            out.append(f"(?:{part}){mark}+" if mark else part)
        return "".join(out)

    def read(self, tokens: list[str], blocks: list[str]) -> list[str] | None:
        """The blocks in main slots, in page order; None when the page doesn't fit."""
        match = self.pattern.fullmatch("".join(self.numbers.get(t, "\0") for t in tokens))
        if match is None:
            return None
        places = {i for slot in self.main for i, _ in match.spans(slot)}
        slots = (i for i, t in enumerate(tokens) if t[0] == "#")
        return [block for i, block in zip(slots, blocks, strict=True) if i in places]


def _is_main(chain: tuple[str, ...], has_article: bool) -> bool:
    """Whether a slot inside these containers holds main text. What is open
    before the article begins doesn't count against it."""
    if has_article:
        first = next((i for i, t in enumerate(chain) if t in _MAIN), None)
        if first is None:
            return False
        chain = chain[first:]
    return not any(t.endswith("!") for t in chain)


@lru_cache(10_000)
def _load(wrapper: str) -> Wrapper:
    return Wrapper(_from_json(json.loads(wrapper)))


def main_text(page: str, wrapper: str | None) -> str:
    """Main text of a page, one line per block. A page that doesn't fit its host's
    wrapper, or fills none of its main slots, is read by a wrapper of its own."""
    tokens, blocks = read_page(page)
    found = _load(wrapper).read(tokens, blocks) if wrapper else None
    return "\n".join(found or _load(json.dumps(wrapper_of(tokens))).read(tokens, blocks) or ())


def _learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    wrappers: dict[str, tuple] = {}

    def learned() -> pd.DataFrame:
        return pd.DataFrame({"host": list(wrappers), "wrapper": list(map(json.dumps, wrappers.values()))}, dtype=object)

    for pages in batches:
        for host, page in zip(pages["host"], pages["html"], strict=True):
            new = wrapper_of(read_page(page)[0])
            wrappers[host] = align(wrappers[host], new) if host in wrappers else new
            if len(wrappers) > HOSTS_HELD:
                yield learned()
                wrappers.clear()
    yield learned()


def _join(rows: pd.DataFrame) -> pd.DataFrame:
    first, *others = (_from_json(json.loads(w)) for w in sorted(set(rows["wrapper"])))
    for other in others:
        first = align(first, other)
    return pd.DataFrame({"host": rows["host"].iloc[:1], "wrapper": json.dumps(first)})


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """One wrapper per host: ``host, wrapper`` from ``host, html``.

    Each task aligns the pages it reads, so that of a host of any size only one
    small wrapper per task reaches the shuffle.
    """
    partial = pages.mapInPandas(_learn, "host string, wrapper string")
    return partial.groupBy("host").applyInPandas(_join, "host string, wrapper string")


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Main text of every page: ``page_id, url, text, n_chars``, one row per input row.

    The text is that of the article (or ``main``) without menus, headers, footers,
    sidebars, notices, adverts, forms, scripts and comments; where a page has no
    such element, all text outside of those. NULL or empty pages have an empty text.
    Pages without a host share one wrapper. Other columns are ignored.
    """
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), url_host(F.col(url_col)).alias("host"),
                        F.coalesce(F.col(html_col), F.lit("")).alias("html"))
    wrappers = broadcast_if_small(infer_wrappers(rows.select("host", "html")), BROADCAST_WRAPPERS)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            text = [main_text(page, wrapper) for page, wrapper in zip(batch["html"], batch["wrapper"], strict=True)]
            yield batch[["page_id", "url"]].assign(text=text)

    return rows.join(wrappers, "host", "left").select("page_id", "url", "html", "wrapper") \
        .mapInPandas(read, "page_id long, url string, text string").withColumn("n_chars", F.length("text").cast("long"))
