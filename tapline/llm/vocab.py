"""Token ids of texts, as a ``tokenizers`` vocabulary file gives them.

Vocabularies that drop white space encode every white-space-separated word on
its own, and cut plain words by a simple rule into pieces that never join
again. So ids are remembered by piece, and the tokenizer sees each new piece
once for each Python worker.
"""

from __future__ import annotations

import os
import re
import struct
from functools import lru_cache

#: Where Python's and Unicode's white space differ: str.split() also cuts at these.
_EXTRA_SPACE = re.compile("[\x1c-\x1f]")
_NOT_SPACE = re.compile("(?:[^\\s]|[\x1c-\x1f])+")
#: How many pieces a worker remembers.
_PIECES = 1_000_000
#: Lower-case Latin letters, and marks that no rule of the vocabulary treats apart.
_LETTERS, _MARKS = "a-zß-öø-ÿ", r"!-&(-/:;=?@\[-`{}~"


def words_of(text: str) -> list[str]:
    """White-space-separated words, by Unicode's definition of white space."""
    return _NOT_SPACE.findall(text) if _EXTRA_SPACE.search(text) else text.split()


class PieceIds(dict):
    """Maps a piece to its token ids, as little-endian unsigned 32-bit integers.

    Plain text is cut into letter runs, digits and runs of marks, as the
    vocabulary's splitting rule does. A word with any other character is one
    piece, which the tokenizer cuts itself.
    """

    _PLAIN = re.compile(f"[{_LETTERS}0-9{_MARKS} \t\n\r]*")
    _PIECE = re.compile(f"[{_LETTERS}]+|[0-9]|[{_MARKS}]+")

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        cut = self._tokenizer.pre_tokenizer.pre_tokenize_str
        #: How the vocabulary spells letters beyond ASCII.
        self._spelled = {n: cut(chr(n))[0][0] for n in range(0xDF, 0x100) if chr(n).isalpha()}

    def _pieces(self, text: str) -> list[str]:
        lower = text.lower()
        if self._PLAIN.fullmatch(lower):
            return self._PIECE.findall(lower)
        out = []
        for word in words_of(text):
            lower = word.lower()
            out += self._PIECE.findall(lower) if self._PLAIN.fullmatch(lower) else [word]
        return out

    def __missing__(self, piece: str) -> bytes:
        if self._PLAIN.fullmatch(piece):  # nothing is left to normalise or to cut
            spelled = piece if piece.isascii() else piece.translate(self._spelled)
            ids = [token.id for token in self._tokenizer.model.tokenize(spelled)]
        else:
            ids = self._tokenizer.encode(piece, add_special_tokens=False).ids
        self[piece] = found = struct.pack(f"<{len(ids)}I", *ids)
        return found

    def text_ids(self, text: str) -> bytes:
        """The ids of a whole text, without begin or end tokens."""
        if len(self) > _PIECES:
            self.clear()
        return b"".join(map(self.__getitem__, self._pieces(text)))


@lru_cache(maxsize=2)
def piece_ids(path: str) -> PieceIds:
    """The vocabulary at ``path``, loaded once for each Python worker."""
    return PieceIds(path)
