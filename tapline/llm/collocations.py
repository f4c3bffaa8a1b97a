"""Phrases whose words occur together far more often than apart, by Toivonen's sampling method.

A phrase can only be frequent if all phrases inside it are. A sample proposes
phrases, with a lowered threshold. One pass over all texts then counts exactly
what was proposed and its negative border: every phrase that was not proposed
although the two phrases one word shorter were. Where the border holds frequent
phrases, the sample missed some, and phrases that contain those are still
uncounted. A further pass follows them to full length at once, so it closes the
search however many the sample missed. That pass also spells phrases out; the
counting pass handles 64-bit keys only.

What is sent to tasks is a bit table of proposed or frequent keys of at most
``2**MAX_BITS`` bits. A key that is in the table by accident only causes some
phrase to be counted that did not have to be, so results do not depend on its size.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapline.llm.words import SLICE_BYTES, mix, run_keys, slices, split_words
from tapline.session import cut_lineage

LONGEST, LEAST, TOP = 5, 100, 2000
#: Share of documents in the sample, and what part of the threshold suffices there.
SAMPLE, LOWERED = 0.1, 0.3
MAX_BITS = 29
_BREAKS = b".,;:!?\n\x0b\x0c\r"
_BREAK = re.compile("[.,;:!?\n-\r]")
_GAPS = _BREAKS + b" \t"
_ALL_WORDS = 0  # stands for the phrase without words, which occurs once at every word


class KeyTable:
    """A bit for each value of the keys' highest bits; tells which keys may be among those it was made from."""

    def __init__(self, keys: DataFrame):
        n = keys.count()
        self.shift = 64 - min(MAX_BITS, max(16, (16 * n).bit_length()))
        place = F.shiftrightunsigned("key", self.shift)
        cells = keys.select(place.alias("at")).groupBy(F.shiftright("at", 6).alias("cell")).agg(
            F.bit_or(F.expr("shiftleft(1L, cast(at & 63 as int))")).alias("bits")).toArrow()
        self.cells = np.zeros(2 ** (64 - self.shift - 6), dtype=np.uint64)
        self.cells[cells["cell"].to_numpy()] = cells["bits"].to_numpy().view(np.uint64)

    def has(self, keys: np.ndarray) -> np.ndarray:
        at = keys >> np.uint64(self.shift)
        return (self.cells[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


@dataclass
class _Phrases:
    """All phrases of some texts: for each length and first word a key and whether the phrase exists."""

    words: object
    lang: list[str]
    lang_of: np.ndarray
    keys: list[np.ndarray]
    fits: list[np.ndarray]

    def spell(self, first: int, length: int) -> str:
        data, start, stop = self.words.data, self.words.start, self.words.stop
        return b" ".join(data[start[w] : stop[w]].tobytes() for w in range(first, first + length)).decode()


def _short_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut very long texts where a phrase cannot continue."""
    for batch in slices(batches):
        if batch.num_rows == 1 and len(text := batch.column("text")[0].as_py() or "") > SLICE_BYTES:
            at = 0
            while at < len(text):
                end = _BREAK.search(text, at + SLICE_BYTES)
                until = end.end() if end else len(text)
                yield pa.RecordBatch.from_arrays([pa.array([text[at:until]]), batch.column("lang")], ["text", "lang"])
                at = until
        else:
            yield batch


def _phrases(batches: Iterator[pa.RecordBatch], longest: int) -> Iterator[_Phrases]:
    for batch in _short_texts(batches):
        words = split_words(batch.column("text"), lower=True, gaps=_GAPS)
        if not len(words.key):
            continue
        text = words.text_of()
        piece = np.searchsorted(np.flatnonzero(np.isin(words.data, list(_BREAKS))), words.start)
        opens = np.flatnonzero(np.append(True, (piece[1:] != piece[:-1]) | (text[1:] != text[:-1])))
        ends = np.repeat(np.append(opens[1:], len(text)), np.diff(np.append(opens, len(text))))
        langs = batch.column("lang").dictionary_encode()
        names = langs.dictionary.to_pylist()
        salt = np.array([int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest()) for x in names], dtype=np.uint64)
        lang_of = langs.indices.to_numpy()[text]
        keys = [mix(run_keys(words.key, n) ^ salt[lang_of]) for n in range(1, longest + 1)]
        yield _Phrases(words, names, lang_of, keys, [np.arange(len(text)) + n <= ends for n in range(1, longest + 1)])


def _counted(p: _Phrases, proposed: KeyTable) -> list[np.ndarray]:
    """For each length which phrases the counting pass counts: words, and those whose two longest parts are proposed."""
    out = [p.fits[0]]
    for n in range(1, len(p.keys)):
        known = proposed.has(p.keys[n - 1])
        out.append(p.fits[n] & known & np.append(known[1:], False))
    return out


def _count_keys(texts: DataFrame, longest: int, least: int, proposed: KeyTable | None) -> DataFrame:
    """``key`` and ``n`` of phrases that occur ``least`` times, among those to count (all without ``proposed``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for p in _phrases(batches, longest):
            taken = _counted(p, proposed) if proposed else p.fits
            keys, n = np.unique(np.concatenate([k[t] for k, t in zip(p.keys, taken)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["key", "n"])

    return texts.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)


def _spell_and_close(texts: DataFrame, longest: int, proposed: KeyTable, frequent: KeyTable) -> DataFrame:
    """``key``, ``lang``, ``phrase`` and ``n`` of frequent phrases (``n`` is 0: they are counted already), of
    phrases that the counting pass left out although all in them may be frequent, and of each language's words."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        told = np.zeros(0, dtype=np.uint64)  # each task spells a counted phrase once
        for p in _phrases(batches, longest):
            totals = np.bincount(p.lang_of, minlength=len(p.lang))
            rows = [(_ALL_WORDS, name, "", n) for name, n in zip(p.lang, totals.tolist())]
            may = np.zeros(0, dtype=bool)
            for length, (keys, fits, counted) in enumerate(zip(p.keys, p.fits, _counted(p, proposed)), 1):
                known = counted & frequent.has(keys)
                new = fits & ~counted & may & np.append(may[1:], False) if length > 1 else np.zeros(len(keys), dtype=bool)
                may = known | new
                found, at = np.unique(keys[known], return_index=True)
                unsaid = ~np.isin(found, told, assume_unique=True)
                told = np.concatenate([told, found[unsaid]])
                first = np.flatnonzero(known)[at[unsaid]]
                rows += [(k, p.lang[p.lang_of[w]], p.spell(w, length), 0) for k, w in zip(found[unsaid].view(np.int64).tolist(), first.tolist())]
                found, at, n = np.unique(keys[new], return_index=True, return_counts=True)
                first = np.flatnonzero(new)[at]
                rows += [(k, p.lang[p.lang_of[w]], p.spell(w, length), m) for k, w, m in zip(found.view(np.int64).tolist(), first.tolist(), n.tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.string(), pa.string(), pa.int64()))], ["key", "lang", "phrase", "n"])

    return texts.mapInArrow(spell, "key long, lang string, phrase string, n long").groupBy("key", "lang", "phrase").agg(F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = LONGEST, least: int = LEAST, sample: float = SAMPLE) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of all phrases of up to ``longest`` words that occur ``least`` times in a language.

    A to Z are read as lower case. Phrases do not cross ``. , ; : ! ?`` or line
    ends. NULL texts count as empty, a NULL language is named ``und``. The empty
    phrase carries each language's number of words, however small.
    """
    texts = docs.select(F.coalesce(text, F.lit("")).alias("text"), F.coalesce(lang, F.lit("und")).alias("lang"))
    lowered = max(1, round(least * sample * LOWERED))
    proposed = KeyTable(cut_lineage(_count_keys(texts.sample(sample, seed=12), longest, lowered, None)))
    counted = cut_lineage(_count_keys(texts, longest, least, proposed))
    spelled = _spell_and_close(texts, longest, proposed, KeyTable(counted))
    n = F.coalesce(counted.n, spelled.n)
    return spelled.join(counted, "key", "left").select("lang", "phrase", n.alias("n")).filter((F.col("n") >= least) | (F.col("phrase") == ""))


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = LONGEST, least: int = LEAST, top: int = TOP, sample: float = SAMPLE) -> DataFrame:
    """The ``top`` phrases of each language that hold together best.

    A phrase of two words or more is cut in two where this gives the lowest
    score, ``1000 * a * n / (l * r)`` rounded down: ``a`` counts the phrase,
    ``l`` and ``r`` its parts, ``n`` all words of the language. Phrases that
    occur only inside one longer phrase are left out. Ties go to the more
    frequent phrase, then to the first by UTF-8 bytes.
    """
    found = cut_lineage(frequent_phrases(docs, text, lang, longest, least, sample))
    sizes = found.filter("phrase = ''").select("lang", F.col("n").alias("total"))
    words = F.split("phrase", " ")
    phrases = found.filter("contains(phrase, ' ')").select("lang", "phrase", F.col("n").alias("a"), words.alias("words"), F.size(words).alias("size"))
    inner = F.explode(F.array(F.expr("slice(words, 1, size - 1)"), F.expr("slice(words, 2, size - 1)")))
    covered = phrases.filter("size > 2").select("lang", "a", inner.alias("part")).groupBy(
        "lang", F.array_join("part", " ").alias("phrase")).agg(F.max("a").alias("longer"))
    halves = (
        phrases.join(covered, ["lang", "phrase"], "left").filter("longer is null or longer < a")
        .withColumn("cut", F.explode(F.expr("sequence(1, size - 1)")))
        .withColumns({"head": F.array_join(F.expr("slice(words, 1, cut)"), " "), "tail": F.array_join(F.expr("slice(words, cut + 1, size)"), " ")})
    )
    part = lambda name, count: found.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    exact = lambda column: F.col(column).cast("decimal(19,0)")
    scored = halves.join(part("head", "l"), ["lang", "head"]).join(part("tail", "r"), ["lang", "tail"]).join(sizes, "lang").withColumns({
        "above": (F.col("a") * 1000).cast("decimal(19,0)") * exact("total"), "below": exact("l") * exact("r")})
    best = scored.groupBy("lang", "phrase", "a", F.col("total").alias("n")).agg(
        F.min(F.struct(F.expr("above div below").alias("score"), "cut", "l", "r")).alias("best"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return best.select("lang", "phrase", "a", "n", "best.l", "best.r", "best.score").withColumn("rank", F.row_number().over(order)).filter(
        F.col("rank") <= top).select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
