"""Language-model scores from Brown classes.

Every word of the training texts is assigned to a class by exchange: it moves to the
class that raises the likelihood of the corpus's class pairs most. The most common words
move one after the other, over several rounds. Then each other word's neighbours are
counted by class in Spark, and it moves to the class that suits them best. Only tables of
classes, and of a bounded number of common words, are held on the driver or in tasks.

A word's probability is that of its class after the class before, times that of the word
in its class. Counts cover all words of all training texts. Each class keeps the share of
its words seen once for words never seen.

Defined results: null and empty texts consist of the end token alone; repeated rows get
equal results; ids are only passed through. Without training texts all words are
unknown and equally likely.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linescope.llm.frames import stored, utf8

END = b""
WORDS = "word binary, n long, held int"


def tokens(text: bytes) -> list[bytes]:
    return [*text.lower().split(), END]


def common_words(texts: DataFrame, size: int, room: int = 300_000) -> list[bytes]:
    """The end token and the words with most tokens. Tasks count, and emit when ``room``
    words are held; words met once by then are left out, since no common word is that rare."""
    def count(batches):
        held = Counter()
        for batch in batches:
            for text in batch["text"]:
                held.update(tokens(text))
                if len(held) > room:
                    yield repeated(held)
                    held = Counter()
        yield repeated(held)

    def repeated(held: Counter) -> pd.DataFrame:
        rows = [(w, n) for w, n in held.items() if n > 1 and w != END]
        return pd.DataFrame(rows, columns=["word", "n"])

    rows = texts.select("text").mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return [END, *[bytes(r.word) for r in rows.orderBy(F.desc("n"), "word").limit(size - 1).collect()]]


def count_pairs(texts: DataFrame, units: dict[bytes, int]) -> np.ndarray:
    """How often each unit follows each other one; texts start after an end token. All
    words without a unit of their own share the last one."""
    rest, size = len(units), len(units) + 1

    def count(batches):
        held = np.zeros(size * size, np.int32)
        for batch in batches:
            for text in batch["text"]:
                ids = np.array([units.get(w, rest) for w in [END, *tokens(text)]])
                pairs, n = np.unique(ids[:-1] * size + ids[1:], return_counts=True)
                held[pairs] += n.astype(np.int32)
        at = np.flatnonzero(held)
        yield pd.DataFrame({"pair": at, "n": held[at].astype(np.int64)})

    found = texts.select("text").mapInPandas(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(size * size)
    table[found["pair"].to_numpy()] = found["n"].to_numpy()
    return table.reshape(size, size)


def exchange(pairs: np.ndarray, classes: int, rounds: int = 8) -> np.ndarray:
    """The class of each unit, by exchange clustering on the counts of unit pairs.

    A unit moves to the class with the highest sum of n log n over class pairs, less
    the sums over single classes."""
    def gain(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    size = len(pairs)
    common_first = np.argsort(-(pairs.sum(0) + pairs.sum(1)), kind="stable")
    member = np.empty(size, np.int64)
    member[common_first] = np.arange(size) % classes
    onto = np.eye(classes)[member]
    after, before = pairs @ onto, pairs.T @ onto  # by unit: counts of the classes that follow and precede it
    table = onto.T @ after
    for _ in range(rounds):
        moved = 0
        for u in common_first:
            row, column, own, old = after[u].copy(), before[u].copy(), pairs[u, u], member[u]
            if not row.any() and not column.any():
                continue
            row[old] -= own
            column[old] -= own
            table[old] -= row
            table[:, old] -= column
            table[old, old] -= own
            rows, columns = table.sum(1) + column, table.sum(0) + row
            # What each class pair sum would be with the unit in each class.
            better = (gain(table + row) - gain(table)).sum(1) + (gain(table.T + column) - gain(table.T)).sum(1)
            corner = table.diagonal()
            better += (gain(corner + row + column + own) - gain(corner + row) - gain(corner + column) + gain(corner))
            better -= gain(rows + row.sum() + own) - gain(rows) + gain(columns + column.sum() + own) - gain(columns)
            new = int(better.argmax())
            table[new] += row
            table[:, new] += column
            table[new, new] += own
            if new != old:
                moved += 1
                member[u] = new
                for around, counts in ((after, pairs[:, u]), (before, pairs[u])):
                    around[:, old] -= counts
                    around[:, new] += counts
        if not moved:
            break
    return member


def classify_others(texts: DataFrame, common: dict[bytes, int], table: np.ndarray) -> DataFrame:
    """(word, n, held): the class of every word that is not common, from the classes of
    the common words beside it.

    ``common`` holds classes, ``table`` counts their pairs. A word is rare beside a class, so
    what it adds to the likelihood in a class is the sum of its neighbours' log shares."""
    classes = len(table)
    table = table + 1 / classes
    ahead = np.log(table / table.sum(1, keepdims=True))  # [class, class that follows]
    behind = np.log(table / table.sum(0))                # [class that precedes, class]
    none = np.zeros((1, classes))
    ahead, behind = np.concatenate([ahead.T, none]), np.concatenate([behind, none])
    most = 1e-9 * np.log(table.sum(1))                   # decides for words without known neighbours

    def around(batches):
        for batch in batches:
            words, codes = [], []
            for text in batch["text"]:
                own = [END, *tokens(text)]
                held = np.array([common.get(w, classes) for w in own])
                at = np.flatnonzero(held == classes)
                words += [own[i] for i in at]
                codes.append(held[at - 1] * (classes + 1) + held[at + 1])
            yield pd.DataFrame({"word": words, "around": np.concatenate(codes)})

    def assign(batches):
        for batch in batches:
            sizes = batch["around"].map(len).to_numpy()
            codes, times = (np.concatenate(batch[c].to_list()) for c in ("around", "times"))
            gains = (behind[codes // (classes + 1)] + ahead[codes % (classes + 1)]) * times[:, None]
            starts = np.cumsum(sizes) - sizes
            yield pd.DataFrame({"word": batch["word"], "n": np.add.reduceat(times, starts),
                                "held": (np.add.reduceat(gains, starts) + most).argmax(1)})

    # No word is common here, so all of a word's rows can meet at once; both steps need one shuffle.
    rows = texts.select("text").mapInPandas(around, "word binary, around int").repartition("word")
    rows = rows.groupBy("word", "around").agg(F.count("*").alias("times"))
    rows = rows.groupBy("word").agg(F.collect_list(F.struct("around", "times")).alias("at"))  # a class pair each at most
    return rows.select("word", "at.around", "at.times").mapInPandas(assign, WORDS)


@dataclass
class WordClasses:
    """What tasks need to know of the words; all of them are in the stored table ``words``."""

    common: dict[bytes, int]  # count * 256 + class of the words that tasks look up
    end: int                  # class of the end token
    sizes: np.ndarray         # tokens by class
    once: np.ndarray          # words seen once by class
    total: int
    distinct: int

    @property
    def unseen(self) -> np.ndarray:
        """The share of each class that is left for words never seen."""
        return (self.once + 1) / (self.sizes + 2)

    @property
    def known(self) -> np.ndarray:
        """By class, log10 of the factor of a word's count."""
        return np.log10((1 - self.unseen) / np.maximum(self.sizes, 1))


def learn(texts: DataFrame, common: int = 1536, classes: int = 64, looked_up: int = 150_000) -> tuple[WordClasses, DataFrame]:
    """Classes of all words of ``texts(text)``; returns them with the stored table (word, n, held)."""
    top = common_words(texts, common)
    pairs = count_pairs(texts, {w: i for i, w in enumerate(top)})
    member = exchange(pairs, classes)[:-1]
    onto = np.eye(classes)[member]
    held = {w: int(m) for w, m in zip(top, member)}
    others = classify_others(texts, held, onto.T @ pairs[:-1, :-1] @ onto)
    own = [(w, int(n), held[w]) for w, n in zip(top, pairs.sum(0)) if n]
    words = stored(texts.sparkSession.createDataFrame(own, WORDS).unionByName(others), "word-classes")

    sizes, once, distinct = (np.zeros(classes, np.int64) for _ in range(3))
    for row in words.groupBy("held").agg(F.sum("n").alias("n"), F.count_if(F.col("n") == 1).alias("once"),
                                         F.count("*").alias("words")).collect():
        sizes[row.held], once[row.held], distinct[row.held] = row.n, row.once, row.words
    known = {bytes(r.word): r.n << 8 | r.held for r in words.orderBy(F.desc("n"), "word").limit(looked_up).collect()}
    return WordClasses(known, held[END], sizes, once, int(sizes.sum()), int(distinct.sum())), words


def class_sequences(docs: DataFrame, model: WordClasses, words: DataFrame, id_col: str = "doc_id", text_col: str = "text"
                    ) -> DataFrame:
    """(doc_id, sequence, n_tokens, n_known, base_score, inside) of each row, stored: the class
    of each token, the number of classes for unseen words, and the log10 probabilities of the
    words by their counts and inside of their classes. Words that tasks do not look up are joined."""
    share, unseen, inside = math.log10(model.total + model.distinct + 1), len(model.sizes), model.known

    def sums(counts: np.ndarray, held: np.ndarray) -> tuple[float, float]:
        """Log probabilities of seen words by their counts alone, and inside of their classes."""
        return float(np.log10(counts + 1).sum()), float((np.log10(counts) + inside[held]).sum())

    def look_up(batches):
        for batch in batches:
            rows = []
            for text in batch.pop("text"):
                own, rare = tokens(text), {}
                # Words to be joined are numbered from -1 down.
                found = np.array([model.common.get(w) or -1 - rare.setdefault(w, len(rare)) for w in own])
                seen = found[found >= 0]
                held = np.where(found < 0, found, found & 255).astype("<i4")
                base, within = sums(seen >> 8, seen & 255)
                rows.append((held.tobytes(), len(own), len(seen), base - len(own) * share, within, list(rare)))
            found = pd.DataFrame(rows, columns=["held", "n_tokens", "n_known", "base_score", "inside", "rare"])
            yield pd.concat([batch.reset_index(drop=True), found], axis=1)

    def complete(batches):
        for batch in batches:
            rows = []
            columns = [batch.pop(c) for c in ("held", "n_known", "base_score", "inside", "places", "joined")]
            for held, n_known, base, within, places, joined in zip(*columns):
                held = np.frombuffer(held, "<i4")
                rare = held < 0
                at = -1 - held[rare]
                n, own = np.zeros(len(at), np.int64), np.full(len(at), unseen)
                if joined is not None:
                    table = np.zeros(int(at.max()) + 1, np.int64)
                    table[places] = joined
                    n, own = table[at] >> 8, np.where(table[at] > 0, table[at] & 255, unseen)
                sequence = held.copy()
                sequence[rare] = own
                more = sums(n[n > 0], own[n > 0])
                rows.append((sequence.astype(np.uint8).tobytes(), n_known + int((n > 0).sum()), base + more[0], within + more[1]))
            found = pd.DataFrame(rows, columns=["sequence", "n_known", "base_score", "inside"])
            yield pd.concat([batch.reset_index(drop=True), found], axis=1)

    texts = docs.select(F.col(id_col).alias("doc_id"), utf8(docs, text_col).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    measures = "n_known long, base_score double, inside double"
    rows = texts.mapInPandas(look_up, f"doc_id {kind}, held binary, n_tokens long, {measures}, rare array<binary>")
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "looked-up-words")
    rare = rows.select("row", F.posexplode("rare").alias("place", "word")).join(words, "word")
    code = (F.shiftleft("n", 8) + F.col("held")).alias("code")
    rare = rare.select("row", F.struct("place", code).alias("w")).groupBy("row").agg(F.collect_list("w").alias("w"))
    rare = rare.select("row", F.col("w.place").alias("places"), F.col("w.code").alias("joined"))
    joined = rows.drop("rare").join(rare, "row", "left").drop("row")
    return stored(joined.mapInPandas(complete, f"doc_id {kind}, n_tokens long, sequence binary, {measures}"), "class-sequences")


def transitions(sequences: DataFrame, classes: int, end: int) -> np.ndarray:
    """The probability of each class after each class, by row; texts start after ``end``."""
    def count(batches):
        table = np.zeros((classes + 1) ** 2, np.int64)
        for batch in batches:
            for sequence in batch["sequence"]:
                held = np.frombuffer(bytes([end]) + sequence, np.uint8).astype(np.int64)
                table += np.bincount(held[:-1] * (classes + 1) + held[1:], minlength=len(table))
        yield pd.DataFrame({"pair": np.arange(len(table)), "n": table})

    table = np.zeros((classes + 1) ** 2)
    for row in sequences.select("sequence").mapInPandas(count, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect():
        table[row.pair] = row.n
    table = table.reshape(classes + 1, -1)[:-1, :-1]
    overall = (table.sum(0) + 1) / (table.sum() + classes)
    return (table + classes * overall) / (table.sum(1, keepdims=True) + classes)


def score(sequences: DataFrame, model: WordClasses, follow: np.ndarray, held_out) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) for each
    row; scores are log10 probabilities of whole texts."""
    # An unseen word may be of any class. What follows it is taken from the class with most words seen once.
    usual = int(model.once.argmax())
    table = np.concatenate([follow, follow[usual:usual + 1]])
    table = np.log10(np.concatenate([table, table @ model.unseen[:, None]], 1))
    @F.pandas_udf("double")
    def moves(texts: pd.Series) -> pd.Series:
        return pd.Series([float(table[np.frombuffer(bytes([model.end]) + t[:-1], np.uint8), np.frombuffer(t, np.uint8)].sum())
                          for t in texts], dtype="float64")

    return sequences.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known",
                            F.lit(model.total).cast("long").alias("train_tokens"), "base_score",
                            (F.col("inside") + moves("sequence")).alias("score"))


def score_texts(docs: DataFrame, held_out, id_col: str = "doc_id", text_col: str = "text", **sizes) -> DataFrame:
    """Scores of all rows under a model of those whose id is not ``held_out``."""
    training = docs.filter(~held_out(F.col(id_col))).select(utf8(docs, text_col).alias("text"))
    model, words = learn(training, **sizes)
    sequences = class_sequences(docs, model, words, id_col, text_col)
    follow = transitions(sequences.filter(~held_out(F.col("doc_id"))), len(model.sizes), model.end)
    return score(sequences, model, follow, held_out)
