"""Chat formatting into windows of a token budget, with loss masks."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formlake.llm.tokens import default_tokenizer, load

#: Tokens of a window, and how many of them may repeat earlier turns.
BUDGET, HISTORY = 2048, 512
OPEN, CLOSE = "### ", "</turn>\n"
WINDOWS = ("conv_id long, window int, text string, n_tokens long, fresh_from long, "
           "loss array<struct<start: long, end: long>>")
DIGESTS = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
           "formatted_chars long")
_PARTS = r"(?:\\.|[^\\:])*", r"(?:\\.|[^\\<]|<(?!/turn>))*"
_TURN = re.compile(rf"### ({_PARTS[0]}): ({_PARTS[1]})</turn>\n", re.DOTALL)


def escape(text: str) -> str:
    """Break up the template's own strings so that a text can't imitate them."""
    return re.sub("#(?=##)", r"#\\", text.replace("\\", "\\\\").replace("</turn>", "<\\/turn>"))


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


@dataclass
class Turn:
    """One formatted turn; ``target`` is the part to learn, in code points."""

    role: str
    text: str
    tokens: int
    target: tuple[int, int] | None


def format_turn(role: str | None, text: str | None, count) -> Turn:
    head = f"{OPEN}{escape(role or '').replace(':', chr(92) + ':')}: "
    body = escape(text or "")
    whole = head + body + CLOSE
    return Turn(role or "", whole, count(whole), (len(head), len(head) + len(body)) if role == "assistant" else None)


def windows(turns: Iterable[Turn], budget: int = BUDGET, history: int = HISTORY) -> Iterator[tuple]:
    """Cut a conversation at turns: ``(text, tokens, fresh_from, loss spans)``.

    Running totals of tokens decide how many turns fit. A leading system turn
    stands in every window but those that it would push over the budget. Behind it, later windows repeat the latest turns
    that fit in ``history``; repeated turns carry no loss, so each target is
    learned once. A turn is never cut: one that is over the budget alone gets a
    window without history. At most a budget of text is held at a time.
    """
    system: Turn | None = None
    old: list[Turn] = []
    new: list[Turn] = []
    total = 0

    def close() -> tuple:
        text = "".join(t.text for t in old)
        fresh_from, spans = len(text), []
        for turn in new:
            if turn.target and turn.target[0] < turn.target[1]:
                spans.append((len(text) + turn.target[0], len(text) + turn.target[1]))
            text += turn.text
        return text, total, fresh_from, spans

    for i, turn in enumerate(turns):
        if new and total + turn.tokens > budget:
            yield close()
            lead = system
            if system and turn.tokens <= budget < system.tokens + turn.tokens:
                lead = None
            kept, room = [], min(history, budget - turn.tokens - (lead.tokens if lead else 0))
            for past in reversed([t for t in old + new if t is not system]):
                if past.tokens > room:
                    break
                kept.append(past)
                room -= past.tokens
            old, new = ([lead] if lead else []) + kept[::-1], []
            total = sum(t.tokens for t in old)
        if i == 0 and turn.role == "system":
            system = turn
        new.append(turn)
        total += turn.tokens
    if new:
        yield close()


def format_conversations(conversations: DataFrame, budget: int = BUDGET, history: int = HISTORY,
                         tokenizer: str | None = None) -> DataFrame:
    """Format ``conv_id, turn, role, text`` rows into training windows.

    One row per window, in order within a conversation: ``text, n_tokens``,
    ``fresh_from`` (where turns start that no earlier window has) and ``loss``
    (spans to learn, in code points). Turns stream through in order, so memory
    is bounded by the budget and the longest turn, not by the conversation.
    NULL texts are empty; NULL turn numbers come first; rows with the same turn
    number are ordered by role and text; a NULL ``conv_id`` is a conversation.
    """
    path = tokenizer or default_tokenizer()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = load(path).count
        for batch in batches:
            turns = zip(batch["role"].to_pylist(), batch["text"].to_pylist(), strict=True)
            yield batch.append_column("tokens", pa.array([format_turn(role, text, tokens).tokens for role, text in turns], pa.int64()))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        held = next(rows, None)
        out: list[tuple] = []
        size = 0
        while held is not None:
            conv_id = held[0]

            def turns() -> Iterator[Turn]:
                nonlocal held
                while held is not None and held[0] == conv_id:
                    yield format_turn(held[1], held[2], lambda _, tokens=held[3]: tokens)
                    held = next(rows, None)

            for n, (text, tokens, fresh, spans) in enumerate(windows(turns(), budget, history)):
                out.append((conv_id, n, text, tokens, fresh, [{"start": a, "end": b} for a, b in spans]))
                size += len(text)
                if size > 4 << 20:
                    yield _rows(out)
                    out, size = [], 0
        yield _rows(out)

    # Tokens are counted where the rows lie, so that a long conversation leaves its one task little to do.
    ordered = conversations.select(F.col("conv_id").cast("long"), "role", "text", F.col("turn").cast("long")) \
        .mapInArrow(count, "conv_id long, role string, text string, turn long, tokens long") \
        .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text", "tokens").mapInArrow(work, WINDOWS)


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    kinds = [pa.int64(), pa.int32(), pa.string(), pa.int64(), pa.int64(), span]
    columns = zip(*rows, strict=True) if rows else [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                      names=["conv_id", "window", "text", "n_tokens", "fresh_from", "loss"])


def read_turns(text: str) -> list[tuple[str, str]]:
    """Roles and texts of formatted turns; the inverse of ``format_turn``."""
    found, at = [], 0
    while at < len(text):
        turn = _TURN.match(text, at)
        if not turn:
            raise ValueError(f"not a formatted turn: {text[at:at + 80]!r}")
        found.append((unescape(turn[1]), unescape(turn[2])))
        at = turn.end()
    return found


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read windows back and sum up each conversation, to compare with its source.

    ``turns_sha256`` covers role, newline, text, newline of each turn once;
    ``loss_chars`` and ``loss_sha256`` the unescaped text to learn. Takes the
    direct output of ``format_conversations``, whose rows are in order.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        state: list | None = None
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if row["window"] == 0:
                    if state:
                        out.append(_closed(state))
                    state = [row["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in read_turns(row["text"][row["fresh_from"]:]):
                    state[1] += 1
                    state[2].update(f"{role}\n{text}\n".encode())
                for span in row["loss"]:
                    learned = unescape(row["text"][span["start"]:span["end"]])
                    state[3] += len(learned)
                    state[4].update(learned.encode())
                state[5] += len(row["text"])
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)], names=names)
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([c], k) for c, k in zip(_closed(state), kinds, strict=True)], names=names)
    return formatted.mapInArrow(work, DIGESTS)


def _closed(state: list) -> tuple:
    return state[0], state[1], state[2].hexdigest(), state[3], state[4].hexdigest(), state[5]
