"""Texts rearranged so that a model learns to fill in their middle.

Each text is cut at two places into prefix, middle and suffix. The places are drawn
from a digest of the document's id, so every run draws the same ones. They are drawn
in code points, while the text is cut in bytes: a compressed set of the byte offsets
at which code points begin tells where the k-th one is.

Defined results: a null text is empty and stays plain; a null id counts as an empty
one; repeated rows get equal results.
"""

from __future__ import annotations

import hashlib
import struct
from bisect import bisect_right
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linescope.llm.frames import utf8

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
SPAN = 1 << 16
MADE = "n long, form string, prefix_chars long, middle_chars long, output binary"


class Runs:
    """Offsets as runs: where each begins, and how many offsets precede its end."""

    def __init__(self, first: np.ndarray, lengths: np.ndarray):
        self.first, self.ends = first, np.cumsum(lengths)

    def select(self, k: int) -> int:
        run = int(np.searchsorted(self.ends, k, "right"))
        return int(self.first[run]) + k - int(self.ends[run - 1] if run else 0)


class Listed:
    """A short sorted list of offsets."""

    def __init__(self, offsets: np.ndarray):
        self.offsets = offsets.astype(np.uint16)

    def select(self, k: int) -> int:
        return int(self.offsets[k])


class Bits:
    """One bit for each place of the span."""

    def __init__(self, held: np.ndarray):
        self.bytes = np.packbits(held)
        self.ends = np.cumsum(np.bitwise_count(self.bytes), dtype=np.int64)

    def select(self, k: int) -> int:
        byte = int(np.searchsorted(self.ends, k, "right"))
        before = int(self.ends[byte - 1]) if byte else 0
        return 8 * byte + int(np.flatnonzero(np.unpackbits(self.bytes[byte:byte + 1]))[k - before])


def container(span: bytes) -> tuple[int, Runs | Listed | Bits]:
    """The number of code points that begin in a span, and the smallest container
    for their offsets: 4 bytes a run, 2 an offset, or 1 for 8 places."""
    if span.isascii():
        return len(span), Runs(np.array([0]), np.array([len(span)]))
    held = (np.frombuffer(span, np.uint8) & 0xC0) != 0x80
    offsets = np.flatnonzero(held)
    starts = np.flatnonzero(np.diff(offsets, prepend=-2) != 1)
    if 4 * len(starts) <= min(2 * len(offsets), SPAN // 8):
        return len(offsets), Runs(offsets[starts], np.diff(starts, append=len(offsets)))
    return len(offsets), Listed(offsets) if 2 * len(offsets) <= SPAN // 8 else Bits(held)


class Boundaries:
    """The byte offsets of a UTF-8 text at which a code point begins, in order."""

    def __init__(self, text: bytes):
        counts, self.containers = zip(*[container(text[i:i + SPAN]) for i in range(0, max(len(text), 1), SPAN)])
        self.ends, self.size = list(accumulate(counts)), len(text)

    def __len__(self) -> int:
        return self.ends[-1]

    def select(self, k: int) -> int:
        """Where the k-th code point begins, from 0; the text's end for k = len."""
        if k == len(self):
            return self.size
        i = bisect_right(self.ends, k)
        return i * SPAN + self.containers[i].select(k - (self.ends[i - 1] if i else 0))


def rearrange(text: bytes, key: str, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20) -> tuple:
    """(n, form, prefix_chars, middle_chars, output) of one text."""
    known = Boundaries(text)
    n = len(known)
    one, two, whether, which = struct.unpack(">4I", hashlib.sha256(f"{seed}:{key}".encode()).digest()[:16])
    if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or whether % 100 >= 100 - plain_percent:
        return n, "plain", None, None, text
    low, high = sorted((one % (n + 1), two % (n + 1)))
    a, b = known.select(low), known.select(high)
    prefix, middle, suffix = PREFIX + text[:a], MIDDLE + text[a:b], SUFFIX + text[b:]
    if which % 100 < spm_percent:
        return n, "spm", low, high - low, suffix + prefix + middle
    return n, "psm", low, high - low, prefix + suffix + middle


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) for each row.

    ``form`` says in which order the parts stand in ``output``: ``psm`` is prefix,
    suffix, middle, and ``spm`` suffix, prefix, middle, each after its mark. A share
    of the texts stays ``plain``, as do those that hold a mark themselves."""
    @F.pandas_udf(MADE)
    def made(texts: pd.Series, keys: pd.Series) -> pd.DataFrame:
        rows = [rearrange(t, k, seed, plain_percent, spm_percent) for t, k in zip(texts, keys)]
        out = pd.DataFrame(rows, columns=["n", "form", "prefix_chars", "middle_chars", "output"])
        return out.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    key = F.coalesce(F.col(id_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), made(utf8(docs, text_col), key).alias("made"))
    return rows.select("doc_id", "made.*").withColumn("output", F.col("output").cast("string"))


def restored(output: str = "output", form: str = "form") -> Column:
    """The text that an output was made of."""
    parts = {"psm": ("^<P>(.*?)<S>(.*?)<M>(.*)$", "$1$3$2"), "spm": ("^<S>(.*?)<P>(.*?)<M>(.*)$", "$2$3$1")}
    text = F.col(output)
    for name, (pattern, order) in parts.items():
        text = F.when(F.col(form) == name, F.regexp_replace(output, f"(?s){pattern}", order)).otherwise(text)
    return text
