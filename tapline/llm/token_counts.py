"""Token counts from a finite-state transducer compiled from BPE merges.

What byte-pair encoding makes of a word's prefix depends on its last token
alone: the encoding of a prefix is that of a shorter one plus the one token that
can follow its last token. A state therefore holds, for each suffix of the
prefix that a longer token could still extend, the last token before it; each
transition carries the change in the number of tokens. States and transitions
are compiled when first needed and kept for all further texts of a worker.

White space always returns the transducer to its start. What a chunk of text
does to any state is thus known from its first word, the count of its inner words
and its last word, and such chunk maps compose in any grouping: long texts are
cut into chunks whose maps are combined pairwise.

Reads ``tokenizers`` files of BPE models that mark word ends and drop white
space. Special strings inside a text count as one token each, as the library
does by default. NULL counts as empty.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapline.llm.vocab import words_of

CHUNK = 1 << 16
REMEMBERED = 1_000_000
STATES = 400_000


def _byte_names() -> list[str]:
    """Printable characters that stand for the 256 bytes in byte-level vocabularies:
    printable Latin-1 bytes stand for themselves, the others follow from U+0100 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return [chr(b if b in shown else next(rest)) for b in range(256)]


class Transducer:
    """Counts the tokens of one piece (letters, a digit or marks) of a word."""

    def __init__(self, merges: list[tuple[str, str]], end: str):
        self.rank = {pair: n for n, pair in enumerate(merges)}
        self.end, self.names = end, _byte_names()
        self.parts = {a + b: (a, b) for a, b in merges}
        self.starts = {t[:n] for t in self.parts for n in range(1, len(t) - (len(end) if t.endswith(end) else 0) + 1)}
        self._clear()

    def _clear(self) -> None:
        self.follows: dict[tuple[str, str], bool] = {}
        self.steps: list[dict[int, tuple[int, int]]] = [{}]
        self.states: list[tuple] = [(("", "", 0),)]  # (suffix, last token before it, tokens up to there)
        self.known = {self.states[0]: 0}

    def _encode(self, symbols: list[str]) -> list[str]:
        """Plain BPE: the earliest merge first, from left to right."""
        while len(symbols) > 1:
            best = min(zip(symbols, symbols[1:]), key=lambda p: self.rank.get(p, 1 << 60))
            if best not in self.rank:
                break
            out, n = [], 0
            while n < len(symbols):
                two = symbols[n : n + 2]
                out.append("".join(two) if tuple(two) == best else symbols[n])
                n += 2 if tuple(two) == best else 1
            symbols = out
        return symbols

    def _symbols(self, token: str) -> list[str]:
        bare = token.removesuffix(self.end) if len(token) > len(self.end) else token
        return [*bare[:-1], bare[-1] + token[len(bare) :]]

    def _can_follow(self, before: str, token: str) -> bool:
        pair = (before, token)
        if pair not in self.follows:
            own = [before] * bool(before) + [token]
            self.follows[pair] = self._encode([s for t in own for s in self._symbols(t)]) == own
        return self.follows[pair]

    def _step(self, state: int, byte: int, last: bool) -> tuple[int, int]:
        """The next state and the change in tokens when ``byte`` is read, as the ``last`` one or not."""
        name = self.names[byte] + self.end * last
        for suffix, before, count in self.states[state]:  # longest suffix first
            token = suffix + name
            if (not suffix or token in self.parts) and self._can_follow(before, token):
                break
        change = count + 1
        if last:
            return 0, change
        live = [(s + name, b, c - change) for s, b, c in self.states[state] if s + name in self.starts]
        following = (*live, ("", token, 0))
        if following not in self.known:
            self.known[following] = len(self.states)
            self.states.append(following)
            self.steps.append({})
        return self.known[following], change

    def count(self, piece: bytes) -> int:
        if len(self.states) > STATES:
            self._clear()
        state = total = 0
        end = len(piece) - 1
        for n, byte in enumerate(piece):
            step = byte if n < end else byte + 256
            if step not in self.steps[state]:
                self.steps[state][step] = self._step(state, byte, n == end)
            state, change = self.steps[state][step]
            total += change
        return total


class ChunkMap(NamedTuple):
    """What a chunk of text does: its text if it has no white space, else what its edges and inner words give."""

    head: str
    inner: int = 0
    tail: str | None = None


class TokenCounter(dict):
    """Maps words to their token counts; counts whole texts by chunk maps."""

    def __init__(self, path: str):
        spec = json.load(open(path, encoding="utf-8"))
        model = spec["model"]
        self.transducer = Transducer([tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]], model["end_of_word_suffix"] or "")
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(split["pattern"]["Regex"])
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.counted: dict[str, int] = {}
        self.special = regex.compile("|".join(map(regex.escape, special)) or "(?!)")

    def __missing__(self, word: str) -> int:
        total = len(self.special.findall(word))
        for part in self.special.split(word) if total else (word,):
            text = part if part.isascii() else unicodedata.normalize("NFC", part)
            text = text.lower() if "Σ" not in text else "".join(c.lower() for c in text)
            for piece in self.pieces.findall(text):
                if piece not in self.counted:
                    if len(self.counted) >= REMEMBERED:
                        self.counted.clear()
                    self.counted[piece] = self.transducer.count(piece.encode())
                total += self.counted[piece]
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = total
        return total

    def _words(self, text: str) -> int:
        return sum(map(self.__getitem__, words_of(text)))

    def chunk_map(self, chunk: str) -> ChunkMap:
        words = words_of(chunk)
        if len(words) < 2 and len(chunk) == sum(map(len, words)):
            return ChunkMap(chunk)
        head = words.pop(0) if words and chunk.startswith(words[0]) else ""
        tail = words.pop() if words and chunk.endswith(words[-1]) else ""
        return ChunkMap(head, sum(map(self.__getitem__, words)), tail)

    def compose(self, a: ChunkMap, b: ChunkMap) -> ChunkMap:
        """The map of two neighbouring chunks."""
        if a.tail is None:
            return ChunkMap(a.head + b.head, b.inner, b.tail)
        if b.tail is None:
            return ChunkMap(a.head, a.inner, a.tail + b.head)
        return ChunkMap(a.head, a.inner + self._words(a.tail + b.head) + b.inner, b.tail)

    def count(self, text: str, chunk: int = CHUNK) -> int:
        if len(text) <= chunk:
            return self._words(text)
        maps = [self.chunk_map(text[n : n + chunk]) for n in range(0, len(text), chunk)]
        while len(maps) > 1:
            maps = [self.compose(*maps[n : n + 2]) if n + 1 < len(maps) else maps[n] for n in range(0, len(maps), 2)]
        return self._words(maps[0].head) + maps[0].inner + self._words(maps[0].tail or "")


@lru_cache(maxsize=2)
def token_counter(path: str) -> TokenCounter:
    """The counter for the vocabulary at ``path``, made once for each Python worker."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 2048, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(vocabulary)
        for batch in batches:
            texts = pc.fill_null(batch.column("text"), "")
            tokens = pa.array([counter.count(t) for t in texts.to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pc.binary_length(texts).cast(pa.int64()), tokens], ["id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(count, f"id {rows.schema['id'].dataType.simpleString()}, n_bytes long, n_tokens long").select(
        F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
