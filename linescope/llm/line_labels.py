"""Quality rules: count rules over whole texts, then line labelling.

A linear-chain conditional random field with two labels, content and
boilerplate, reads the lines of a text in order. Viterbi decoding finds the best
label sequence, and the share of words in content lines decides whether the text
is kept.

Defined results: a null or empty text has zero counts and fails the base rules;
repeated rows get equal results; a null id is passed through.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linescope.llm.frames import utf8

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\v\f\r"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WINDOW = 8

# What a line shows, one bit each, in this order.
TRAITS = ("many_symbols", "some_symbols", "capitals", "exclaims", "few_distinct_words", "very_short", "long",
          "ends_sentence", "many_digits", "seen_before", "long_words", "mostly_one_word")

SCHEMA = T.StructType([
    T.StructField("n_words", T.LongType()), T.StructField("word_chars", T.LongType()),
    T.StructField("n_symbols", T.LongType()), T.StructField("n_dup_lines", T.LongType()),
    T.StructField("n_repeat_words", T.LongType()), T.StructField("base_failed", T.BooleanType()),
    T.StructField("kept", T.BooleanType()), T.StructField("content_share", T.DoubleType()),
])


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words inside word windows that the text holds at least twice.

    Windows are compared exactly: each position gets the number of its distinct
    1-, 2-, 4- and at last 8-word string (``window`` is a power of two)."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    numbers: dict[bytes, int] = {}
    codes = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    width = 1
    while width < window:
        distinct, codes = np.unique((codes[:-width] << 32) | codes[width:], return_inverse=True)
        width *= 2
        if len(distinct) == len(codes):
            return 0
    twice = np.bincount(codes)[codes] > 1
    edges = np.zeros(len(words) + 1, np.int64)
    at = np.flatnonzero(twice)
    np.add.at(edges, at, 1)
    np.add.at(edges, at + window, -1)
    return int((np.cumsum(edges) > 0).sum())


def line_traits(line: bytes, words: list[bytes], seen: bool) -> int:
    """The traits of a line with at least one word, as a bit mask."""
    n, size = len(words), len(line)
    symbols = size - len(line.translate(None, SYMBOLS))
    distinct = len(set(words))
    bits = (
        symbols >= n / 2, 0 < symbols < n / 2, size - len(line.translate(None, CAPITALS)) > size / 2,
        line.count(b"!") > n / 2, n >= 8 and distinct < n / 2, n < 4, n >= 15,
        line.rstrip()[-1:] in (b".", b"!", b"?", b":", b'"'), size - len(line.translate(None, b"0123456789")) > size / 3,
        seen, size > 11 * n, n >= 8 and distinct < n / 8,
    )
    return sum(1 << i for i, on in enumerate(bits) if on)


def describe(text: bytes) -> tuple[list[int], list[int], int, list[bytes]]:
    """Traits and word counts of the lines that have words, the number of lines
    equal to an earlier one, and all words."""
    masks, sizes, repeats, seen, everything = [], [], 0, set(), []
    for line in text.split(b"\n"):
        words = line.split()
        if words:
            again = line in seen
            repeats += again
            seen.add(line)
            masks.append(line_traits(line, words, again))
            sizes.append(len(words))
            everything += words
    return masks, sizes, repeats, everything


@dataclass(frozen=True)
class LineField:
    """A two-label linear chain. ``emit`` scores content against boilerplate for
    each trait (the last entry is the bias); ``move[a][b]`` scores label b after
    label a, with 1 for content."""

    emit: tuple[float, ...] = (0.0,) * (len(TRAITS) + 1)
    move: tuple[tuple[float, float], tuple[float, float]] = ((0.0, 0.0), (0.0, 0.0))

    def scores(self, masks: list[int]) -> list[float]:
        known: dict[int, float] = {}
        for m in set(masks):
            known[m] = self.emit[-1] + sum(w for i, w in enumerate(self.emit[:-1]) if m >> i & 1)
        return [known[m] for m in masks]

    def decode(self, masks: list[int]) -> list[int]:
        """The best label sequence by Viterbi decoding; ties are content."""
        (bb, bc), (cb, cc) = self.move
        junk = content = 0.0
        back: list[tuple[int, int]] = []
        for i, score in enumerate(self.scores(masks)):
            if i:
                to_junk, to_content = content + cb >= junk + bb, content + cc >= junk + bc
                back.append((int(to_junk), int(to_content)))
                junk, content = (content + cb if to_junk else junk + bb), (content + cc if to_content else junk + bc)
            content += score
        label = int(content >= junk)
        labels = [label]
        for step in reversed(back):
            label = step[label]
            labels.append(label)
        return labels[::-1] if masks else []


def fit_field(chains: list[tuple[list[int], int]], rounds: int = 200, rate: float = 0.3,
              penalty: float = 1e-3) -> LineField:
    """Fit the field by gradient ascent on the chains' log-likelihood.

    ``chains`` holds, per labelled text, its line traits and the label of its
    lines. All chains advance together, one line at a time."""
    chains = sorted((c for c in chains if c[0]), key=lambda c: -len(c[0]))
    if len({label for _, label in chains}) < 2:
        return LineField()
    lengths = np.array([len(c[0]) for c in chains])
    label = np.array([c[1] for c in chains])
    first = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    masks = np.concatenate([np.asarray(c[0], np.int64) for c in chains])
    traits = np.hstack([(masks[:, None] >> np.arange(len(TRAITS))) & 1, np.ones((len(masks), 1), np.int64)]).astype(float)
    truth = np.repeat(label, lengths)
    live = [int((lengths > t).sum()) for t in range(lengths[0])]
    # A text counts once however many lines it has.
    share = 1.0 / lengths / len(chains)
    weight = np.repeat(share, lengths)
    emit, move = np.zeros(traits.shape[1]), np.zeros((2, 2))
    truth_move = np.zeros((2, 2))
    np.add.at(truth_move, (label, label), (lengths - 1) * share)
    speed_emit, speed_move = np.zeros_like(emit), np.zeros_like(move)
    for _ in range(rounds):
        score = np.zeros((len(masks), 2))
        score[:, 1] = traits @ emit
        ahead = np.zeros((len(masks), 2))
        for t, k in enumerate(live):
            at = first[:k] + t
            ahead[at] = score[at] + (np.logaddexp.reduce(ahead[at - 1][:, :, None] + move, axis=1) if t else 0)
        behind = np.zeros((len(masks), 2))
        want_move = np.zeros((2, 2))
        total = np.logaddexp.reduce(ahead[first + lengths - 1], axis=1)
        for t in range(len(live) - 1, 0, -1):
            k = live[t]
            at = first[:k] + t
            step = move + (score[at] + behind[at])[:, None, :]
            behind[at - 1] = np.logaddexp.reduce(step, axis=2)
            want_move += (np.exp(ahead[at - 1][:, :, None] + step - total[:k, None, None]) * share[:k, None, None]).sum(0)
        chance = np.exp(ahead[:, 1] + behind[:, 1] - np.repeat(total, lengths))
        speed_emit = 0.9 * speed_emit + traits.T @ ((truth - chance) * weight) - penalty * emit
        speed_move = 0.9 * speed_move + truth_move - want_move - penalty * move
        emit, move = emit + rate * speed_emit, move + rate * speed_move
    return LineField(tuple(emit), tuple(map(tuple, move)))


def learn_field(docs: DataFrame, labels: DataFrame, sample: int = 3000, id_col: str = "doc_id",
                text_col: str = "text", label_col: str = "quality") -> LineField:
    """Fit the field on at most ``sample`` labelled texts, those whose ids hash
    lowest. Lines take their text's label. Without labels of both kinds every
    line counts as content."""
    chosen = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
              .filter("id IS NOT NULL AND label IS NOT NULL").groupBy("id").agg(F.max("label").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(sample))

    def lines(batches):
        for batch in batches:
            yield pd.DataFrame({"masks": [describe(t)[0] for t in batch["text"]], "label": batch["label"]})

    texts = docs.select(F.col(id_col).alias("id"), utf8(docs, text_col).alias("text")).join(F.broadcast(chosen), "id")
    rows = texts.select("text", "label").mapInPandas(lines, "masks array<int>, label int").collect()
    return fit_field(sorted((list(r.masks), r.label) for r in rows))


def judge(text: Column, field: LineField, min_words: int = 20, max_repeat_pct: int = 30,
          min_content: float = 0.5) -> Column:
    """Counts and verdict of a UTF-8 text column, as a struct (see SCHEMA)."""

    @F.pandas_udf(SCHEMA)
    def verdict(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            text = text or b""
            masks, sizes, repeats, words = describe(text)
            n = len(words)
            inner = text.translate(None, SPACES)
            chars = int((np.frombuffer(inner, np.uint8) & 0xC0 != 0x80).sum())
            again = repeated_words(words)
            failed = n < min_words or 100 * again > max_repeat_pct * n
            share = sum(s for s, label in zip(sizes, field.decode(masks)) if label) / n if n else 0.0
            rows.append((n, chars, len(text) - len(text.translate(None, SYMBOLS)), repeats, again, failed,
                         not failed and share >= min_content, share))
        return pd.DataFrame(rows, columns=SCHEMA.fieldNames())

    return verdict(text)


def quality_report(docs: DataFrame, field: LineField, id_col: str = "doc_id", text_col: str = "text",
                   **limits) -> DataFrame:
    """One row per text: its counts, the base verdict and the final verdict."""
    judged = docs.select(F.col(id_col), judge(utf8(docs, text_col), field, **limits).alias("found"))
    return judged.select(id_col, "found.*")


def keep_good(docs: DataFrame, field: LineField, text_col: str = "text", **limits) -> DataFrame:
    """The rows whose text passes, unchanged."""
    return docs.filter(judge(utf8(docs, text_col), field, **limits)["kept"])
