"""Personal data in texts, found from anchors.

One pass of an Aho-Corasick automaton finds what personal data cannot do
without: at-signs, digits, plus signs, schemes and words that announce an
identifier. Small parsers then expand each anchor to the boundaries of the
address or number around it and check it. Nothing else of a text is looked at.

Kinds, in the order in which spans are listed:

* ``email``: local part, at-sign and a domain of two labels or more
* ``ip``: four dotted numbers up to 255
* ``card``: 13 to 19 digits, single spaces or hyphens between them, that pass the Luhn check
* ``phone``: a plus sign and 9 to 15 digits with usual punctuation
* ``url``: a scheme and what follows up to white space, quotes or brackets
* ``account``: an identifier or secret of eight characters or more, with a digit, after a word that announces one
  and perhaps "number", "no." or the like; an IBAN may be printed in groups if its length and check digits are right

Matches of a kind do not overlap and the leftmost wins; one that fails its check
is dropped with all its characters. NULL counts as empty.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from string import ascii_letters, digits

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "url", "account")
CUES = ("iban", "account", "passport", "ssn", "token", "password", "secret", "api_key", "apikey")
ALNUM = frozenset(ascii_letters + digits)
LABEL = frozenset(ascii_letters + digits + "-")
LOCAL = frozenset(ascii_letters + digits + "._%+-")
PHONE = frozenset(digits + " ().-")
SCHEME = frozenset(ascii_letters + digits + "+.-")
IDENTIFIER = frozenset(ascii_letters + digits + "_-")
#: What may stand between an announcing word and the identifier.
LEAD = re.compile(
    r"""(?:[ \t:=\"'#]{1,8}|[_-](?=n))(?:(?:(?:no|nr|num)\.[ \t:=\"'#]{0,8}|(?:no|nr|num|number|is)[ \t:=\"'#]{1,8})){0,3}""", re.I)
#: Characters of an IBAN by country.
IBAN_LENGTHS = {country: int(length) for length, countries in (row.split(":") for row in (
    "15:NO", "16:BE", "18:DK FI FK FO GL NL SD", "19:MK SI", "20:AT BA EE KZ LT LU MN XK", "21:CH HR LI LV",
    "22:BG BH CR DE GB GE IE ME RS VA", "23:AE GI IL IQ OM SO TL", "24:AD CZ ES MD PK RO SA SE SK TN VG",
    "25:LY PT ST", "26:IS TR", "27:BI DJ FR GR IT MC MR SM", "28:AL AZ BY CY DO GT HN HU LB NI PL SV",
    "29:BR EG PS QA UA", "30:JO KW MU", "31:MT SC", "32:LC", "33:RU", "30:YE")) for country in countries.split()}
URL_END = frozenset(" \t\n\v\f\r\"'<>`{}|\\^")
Spans = list[tuple[int, int]]


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for text in ("@", "+", "://", *digits):
        found.add_word(text, text)
    for cue in CUES:
        for form in (cue, cue.capitalize(), cue.upper()):
            found.add_word(form, "cue")
    found.make_automaton()
    return found


def _while(text: str, at: int, allowed: frozenset, step: int = 1, stop: int | None = None) -> int:
    """The first position from ``at`` on, going by ``step``, that is ``stop`` or not ``allowed``."""
    stop = (len(text) if step > 0 else -1) if stop is None else stop
    while at != stop and text[at] in allowed:
        at += step
    return at


def _email(text: str, at: int, free: int) -> tuple[int, int] | None:
    start = _while(text, at - 1, LOCAL, -1, free - 1) + 1
    end = _while(text, at + 1, LABEL)
    if start == at or end == at + 1:
        return None
    labels = 1
    while end + 1 < len(text) and text[end] == "." and text[end + 1] in LABEL:
        end, labels = _while(text, end + 1, LABEL), labels + 1
    return (start, end) if labels > 1 else None


def _phone(text: str, at: int) -> tuple[int, int] | None:
    if at + 1 >= len(text) or text[at + 1] not in digits:
        return None
    end = _while(text, at + 2, PHONE)
    while end > at + 2 and text[end - 1] not in digits:
        end -= 1
    return (at, end) if end > at + 3 and 9 <= sum(c in digits for c in text[at:end]) <= 15 else None


def _iban(text: str, start: int) -> int | None:
    """The end of the IBAN that begins at ``start``, with single spaces between groups."""
    left, end = IBAN_LENGTHS.get(text[start : start + 2].upper(), 0), start
    number = ""
    while len(number) < left and end < len(text):
        if text[end] in ALNUM:
            number += text[end]
        elif text[end] != " " or text[end - 1] == " ":
            return None
        end += 1
    if not left or len(number) < left or end < len(text) and text[end] in IDENTIFIER or not number[2:4].isdecimal():
        return None
    return end if int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97 == 1 else None


def _account(text: str, at: int) -> tuple[int, int] | None:
    lead = LEAD.match(text, at)
    if not lead:
        return None
    start = lead.end()
    if end := _iban(text, start):
        return start, end
    end = _while(text, start, IDENTIFIER)
    return (start, end) if end - start >= 8 and any(c in digits for c in text[start:end]) else None


def _chains(text: str, runs: Spans, joints: str) -> Iterator[Spans]:
    """Runs of digits that single characters of ``joints`` connect."""
    chain: Spans = []
    for run in runs:
        if chain and not (run[0] == chain[-1][1] + 1 and text[run[0] - 1] in joints):
            yield chain
            chain = []
        chain.append(run)
    if chain:
        yield chain


def luhn(number: str) -> bool:
    """Whether the check digit of ``number`` is right."""
    total = sum(int(d) for d in number[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in number[-2::-2])
    return total % 10 == 0


def find_spans(text: str) -> dict[str, Spans]:
    """Start and end (exclusive, in code points) of all spans of each kind."""
    found: dict[str, Spans] = {kind: [] for kind in KINDS}
    runs: Spans = []
    digits_to = url_to = account_to = 0
    if not text:
        return found
    for last, anchor in _anchors().iter(text):
        if anchor in digits:
            if last >= digits_to:
                digits_to = _while(text, last, frozenset(digits))
                runs.append((last, digits_to))
        elif anchor == "@":
            if span := _email(text, last, found["email"][-1][1] if found["email"] else 0):
                found["email"].append(span)
        elif anchor == "+":
            if span := _phone(text, last):
                found["phone"].append(span)
        elif anchor == "://":
            start = _while(text, last - 3, SCHEME, -1, url_to - 1) + 1 if last - 2 > url_to else last - 2
            if start < last - 2:
                url_to = next((n for n in range(last + 1, len(text)) if text[n] in URL_END), len(text))
                if url_to > last + 1:
                    found["url"].append((start, url_to))
        elif last >= account_to and (span := _account(text, last + 1)):
            found["account"].append(span)
            account_to = span[1]
    for chain in _chains(text, runs, "."):
        for n in range(0, len(chain) - 3, 4):
            parts = [text[a:b].lstrip("0") for a, b in chain[n : n + 4]]
            if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
                found["ip"].append((chain[n][0], chain[n + 3][1]))
    for chain in _chains(text, runs, " -"):
        size = sum(b - a for a, b in chain)
        if 13 <= size <= 19 and luhn("".join(text[a:b] for a, b in chain)):
            found["card"].append((chain[0][0], chain[-1][1]))
    return found


def _listed(found: dict[str, Spans], kinds: tuple[str, ...]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for kind in kinds for a, b in found[kind])


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id, the number of spans of each kind
    (``n_email`` and so on), ``base_spans`` (of the first four kinds) and ``spans``,
    written as ``kind:start:end``, by kind and then start, joined by commas."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_spans(t.as_py() or "") for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([
                batch.column("id"),
                *(pa.array([len(f[kind]) for f in found], pa.int64()) for kind in KINDS),
                pa.array([_listed(f, BASE_KINDS) for f in found], pa.string()),
                pa.array([_listed(f, KINDS) for f in found], pa.string()),
            ], ["id", *(f"n_{kind}" for kind in KINDS), "base_spans", "spans"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
    counts = "".join(f"n_{kind} long, " for kind in KINDS)
    return rows.mapInArrow(
        search, f"id {rows.schema['id'].dataType.simpleString()}, {counts}base_spans string, spans string").withColumnRenamed("id", id_col)
