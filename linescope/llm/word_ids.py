"""Token ids of whole texts, encoding each distinct word once.

The tokenizers used here never let a token reach over the start of a run of
white space. So a text's tokens are those of its pieces in order, and a piece
that a worker has met lately need not be encoded again.
"""

from __future__ import annotations

import functools
import re

import numpy as np
from tokenizers import Tokenizer

# Python counts four control characters as white space, the tokenizers do not.
_SPACE = r"[^\S\x1c-\x1f]"
PIECES = re.compile(rf"{_SPACE}*[\S\x1c-\x1f]+|{_SPACE}+")
# A word of Latin letters with punctuation after it, which is encoded apart.
PLAIN = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


def byte_letters() -> dict[int, str]:
    """The printable character by which byte-level tokenizers write each byte:
    itself where it is printable, else the next one from code point 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class PieceIds:
    """Ids by piece. The pieces of the last ``room`` to twice as many misses are
    held, so a worker's memory stays bounded and common words stay known."""

    def __init__(self, path: str, room: int = 250_000):
        self.tokenizer, self.room = Tokenizer.from_file(path), room
        self.model, self.letters = self.tokenizer.model, byte_letters()
        self.lowers = "Lowercase" in str(self.tokenizer.normalizer)
        outer = self

        class Held(dict):
            def __missing__(self, piece):
                return outer.learn(piece)

        self.kind, self.old, self.new = Held, {}, Held()

    def pack(self, ids: list[int]):
        """What is held of a piece; values of joined pieces add up."""
        return np.array(ids, "<u4").tobytes()

    def word(self, text: str) -> list[int]:
        """Ids of one run of Latin letters, without the steps that leave it as it is."""
        text = text.lower() if self.lowers else text
        return [t.id for t in self.model.tokenize(text.encode().decode("latin-1").translate(self.letters))]

    def learn(self, piece):
        found = self.old.get(piece)
        if found is None:
            text = piece.decode() if isinstance(piece, bytes) else piece
            plain = PLAIN.fullmatch(text)
            if not plain:
                found = self.pack(self.tokenizer.encode(text, add_special_tokens=False).ids)
            elif plain[2]:
                word, rest = plain.groups()
                found = (self.new[word.encode()] + self.new[rest.encode()] if isinstance(piece, bytes)
                         else self.new[word] + self.new[rest])
            else:
                found = self.pack(self.word(text))
        if len(self.new) >= self.room:
            self.old, self.new = self.new, self.kind()
        if len(piece) < 64:
            self.new[piece] = found
        return found

    def joined(self, text: bytes) -> bytes:
        """Little-endian unsigned 32-bit ids of a text, under a tokenizer that
        drops white space."""
        return b"".join([self.new[w] for w in text.split()])


class PieceCounts(PieceIds):
    """The number of ids by piece."""

    pack = staticmethod(len)

    def total(self, text: str) -> int:
        """Number of ids of a text, under a tokenizer that keeps white space."""
        return sum([self.new[p] for p in PIECES.findall(text)])


@functools.lru_cache(maxsize=1)
def piece_ids(path: str) -> PieceIds:
    """The worker's ids for one tokenizer file, kept from task to task."""
    return PieceIds(path)


@functools.lru_cache(maxsize=1)
def piece_counts(path: str) -> PieceCounts:
    return PieceCounts(path)
