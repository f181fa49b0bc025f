"""Token ids of whole texts, with each distinct word tokenized once per worker."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
from tokenizers import Tokenizer

TOKENIZER = "word_bpe_49k.json"
#: Words that a worker remembers before it starts anew.
CACHE_WORDS = 500_000
#: Longer texts are worked on in parts, by so many words at a time.
LONG_TEXT, PART = 4 << 20, 100_000
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
#: ASCII marks that a word may end in without changing the letters before them.
_MARKS = b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


def default_tokenizer() -> str:
    """Path of the tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


class WordTokenizer:
    """For tokenizers that drop white space and never join words across it,
    so that a text's ids are those of its words one after another."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.known: dict[bytes, bytes] = {}
        # Whether letters alone reach the model in lower case and otherwise as
        # they are, and marks behind them are tokens of their own.
        trial = ["thequick", "brownfoxjumps", "Over", "LAZYdogs", "zephyrs"]
        self.plain = all(self._whole([w + end])[0] == self._letters(w.lower()) + b"".join(self._whole([end] if end else []))
                         for w in trial for end in ("", ",", ").", "&&&"))

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, dtype="<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _letters(self, word: str) -> bytes:
        return b"".join(t.id.to_bytes(4, "little") for t in self.model.tokenize(word))

    def _learn(self, words: list[bytes]) -> None:
        """Remember the ids of new words. Most are letters with marks behind
        them and skip the tokenizer's normalizer, which costs more than the rest."""
        known, others = self.known, []
        for word in words:
            letters = word.rstrip(_MARKS)
            if not (self.plain and letters.isalpha()):
                others.append(word)
                continue
            marks, letters = word[len(letters):], letters.lower()
            if letters not in known:
                known[letters] = self._letters(letters.decode())
            if marks and marks not in known:
                known[marks] = self._whole([marks.decode()])[0]
            known[word] = known[letters] + known[marks] if marks else known[letters]
        known.update(zip(others, self._whole([w.decode("utf-8", "replace") for w in others]), strict=True))

    def encode_words(self, words: list[bytes]) -> bytes:
        """Ids as little-endian unsigned 32-bit numbers."""
        known = self.known
        new = [w for w in set(words) if w not in known]
        if new:
            if len(known) + len(new) > CACHE_WORDS:
                known.clear()
                new = list(set(words))
            self._learn(new)
        return b"".join(map(known.__getitem__, words))

    def encode(self, text: str) -> Iterator[bytes]:
        """Ids in parts of bounded size."""
        data = text.encode("utf-8", "replace")
        if len(data) <= LONG_TEXT:
            yield self.encode_words(data.split())
            return
        words = (m[0] for m in _WORD.finditer(data))
        while part := list(islice(words, PART)):
            yield self.encode_words(part)

    def count(self, text: str) -> int:
        return sum(map(len, self.encode(text))) // 4


@lru_cache(1)
def load(path: str) -> WordTokenizer:
    """One tokenizer per Python worker."""
    return WordTokenizer(path)
