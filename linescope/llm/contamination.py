"""Benchmark passages inside documents.

A document is compared with each benchmark item over windows of the item's own
number of words; a text shorter than the item is one window. Windows get a SimHash fingerprint of their five-word shingles. A
multi-index finds all item fingerprints within the radius: if two 64-bit
fingerprints differ in at most ``radius`` bits, one of their eight bytes differs in
at most ``radius // 8``. Candidates are verified by the exact similarity of the
shingles with their weights, the sum of smaller over the sum of larger counts.

Only windows that could reach the similarity are fingerprinted: enough of their
shingles must occur in some item. Case and ASCII punctuation are ignored.

The benchmark is the query set. It is read in blocks of bounded size, and each
block is compared with all documents.

Defined results: items without words match nothing; items of fewer than five words
are one shingle; null and empty texts match nothing; repeated rows and items with
equal ids give repeated rows.
"""

from __future__ import annotations

import string
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linescope.llm.frames import utf8

MARKS = string.punctuation.encode()
STARTS = 1 << 14
BITS = np.array([bin(v).count("1") for v in range(256)], np.uint8)


def words_of(text: bytes) -> list[bytes]:
    return text.lower().translate(None, MARKS).split()


def shingle_bits(words: list[bytes], size: int) -> np.ndarray:
    """The 64 hash bits of each shingle, one row each."""
    hashes = [xxhash.xxh64_digest(b" ".join(words[i:i + size])) for i in range(len(words) - size + 1)]
    return np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8)).reshape(-1, 64)


class Passages:
    """Benchmark items, searchable in texts. Picklable; held by each worker."""

    def __init__(self, items: list[tuple[object, bytes]], size: int = 5, similarity: float = 0.8, radius: int = 20):
        self.similarity, self.radius = similarity, radius
        self.numbers: dict[bytes, int] = {}
        self.known: dict[int, set] = defaultdict(set)
        groups = defaultdict(list)
        for key, text in items:
            words = words_of(text)
            if words:
                k = min(size, len(words))
                ids = [self.numbers.setdefault(w, len(self.numbers)) for w in words]
                weights = Counter(zip(*(ids[i:] for i in range(k))))
                self.known[k].update(weights)
                bits = shingle_bits(words, k)
                groups[k, len(words)].append((key, weights, np.packbits(2 * bits.sum(0, dtype=int) > len(bits))))
        # By window size: keys, weights, fingerprints, and for each byte and value the items near it.
        self.groups = {}
        near = BITS[np.arange(256)[:, None] ^ np.arange(256)] <= radius // 8
        for at, members in groups.items():
            prints = np.array([m[2] for m in members])
            index = np.stack([near[:, prints[:, b]] for b in range(8)])
            self.groups[at] = [m[0] for m in members], [m[1] for m in members], prints, index

    def find(self, text: bytes) -> list[tuple]:
        """(item, first word, words, similarity) of the best window of each item found."""
        words = words_of(text)
        get = self.numbers.get
        ids = [get(w, -1) for w in words]
        best: dict[tuple[int, int, int], tuple[float, int]] = {}
        for k, known in self.known.items():
            shingles = list(zip(*(ids[i:] for i in range(k))))
            if known.isdisjoint(shingles):
                continue
            hits = np.concatenate([[0], np.cumsum([s in known for s in shingles])])
            for (size, n), (keys, weights, prints, index) in self.groups.items():
                if size != k:
                    continue
                # A text shorter than the item is one window of its own length.
                n_here, whole = min(n, len(words)), n - k + 1
                spread = n_here - k + 1
                starts = np.flatnonzero(hits[spread:] - hits[:-spread] >= self.similarity * whole)
                for at in range(0, len(starts), STARTS):
                    part = starts[at:at + STARTS]
                    for run in np.split(part, np.flatnonzero(np.diff(part) > n_here) + 1):
                        first = int(run[0])
                        bits = shingle_bits(words[first:int(run[-1]) + n_here], k)
                        sums = np.vstack([np.zeros((1, 64), np.int64), np.cumsum(bits, 0, dtype=np.int64)])
                        found = np.packbits(2 * (sums[run - first + spread] - sums[run - first]) > spread, axis=1)
                        near = reduce(np.logical_or, (index[b][found[:, b]] for b in range(8)))
                        for w, item in zip(*np.nonzero(near)):
                            if BITS[found[w] ^ prints[item]].sum() > self.radius:
                                continue
                            start = int(run[w])
                            own = Counter(shingles[start:start + spread])
                            less = (own & weights[item]).total()
                            alike = less / (spread + whole - less)
                            place = (k, n, int(item))
                            if alike >= self.similarity and alike > best.get(place, (0, 0))[0]:
                                best[place] = alike, start
        return [(self.groups[k, n][0][item], start, min(n, len(words)), alike) for (k, n, item), (alike, start) in best.items()]


def passage_blocks(items: DataFrame, block_bytes: int = 4 << 20, id_col: str = "item_id", text_col: str = "text",
                   **limits) -> Iterator[Passages]:
    """The benchmark in blocks of about ``block_bytes`` of text."""
    block, held = [], 0
    for key, text in items.select(F.col(id_col), utf8(items, text_col)).toLocalIterator():
        block.append((key, bytes(text)))
        held += len(text)
        if held >= block_bytes:
            yield Passages(block, **limits)
            block, held = [], 0
    yield Passages(block, **limits)


def find_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", **limits) -> DataFrame:
    """(doc_id, item_id, first_word, n_words, similarity): each document that holds
    an item, with the best place of that item in it."""
    texts = docs.select(F.col(id_col).alias("doc_id"), utf8(docs, text_col).alias("text"))
    kinds = [texts.schema["doc_id"].dataType.simpleString(), items.schema[item_col].dataType.simpleString()]
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, first_word long, n_words long, similarity double"

    def search(passages):
        def run(batches):
            for batch in batches:
                rows = [(key, *hit) for key, text in zip(batch["doc_id"], batch["text"]) for hit in passages.find(text)]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "first_word", "n_words", "similarity"])
        return run

    found = [texts.mapInPandas(search(p), schema) for p in passage_blocks(items, id_col=item_col, **limits)]
    return reduce(DataFrame.unionByName, found)


def drop_contaminated(docs: DataFrame, items: DataFrame, text_col: str = "text", **limits) -> DataFrame:
    """The rows whose texts hold no benchmark item, unchanged."""
    def clean_of(passages: Passages):
        @F.pandas_udf("boolean")
        def clean(texts: pd.Series) -> pd.Series:
            return pd.Series([not passages.find(t) for t in texts], dtype=bool)
        return clean

    for passages in passage_blocks(items, **limits):
        docs = docs.filter(clean_of(passages)(utf8(docs, text_col)))
    return docs
