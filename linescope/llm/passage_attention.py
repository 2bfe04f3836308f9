"""Text quality by attention-based multiple-instance learning.

A text is a bag of passages; only whole texts are labelled. Each passage is encoded by
a small layer. Gated attention weighs the passages, and the weighted sum of their
encodings gives the probability of label 1. All weights are learned together from the
labels of whole texts.

The model sees only how passages are written: shares of symbols, capitals, digits and
punctuation, repetition, and lengths. It never sees ids, sources or languages.

Defined results: null and empty texts are one passage without words; repeated rows get
equal scores; without labels of both kinds every score is the share of label 1, or 0.5.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linescope.llm.frames import utf8

PASSAGE = 64
CLASSES = (b"#*$%&|<>", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"!", b".,;:?", b"|", bytes(range(128, 256)))
TRAITS = len(CLASSES) + 7


def encode_passages(text: bytes) -> np.ndarray:
    """Traits of each passage of a text, one row each."""
    words = text.split()
    total = math.log1p(len(words))
    rows = []
    for at in range(0, max(1, len(words)), PASSAGE):
        part = words[at:at + PASSAGE]
        joined = b" ".join(part)
        n, size = max(1, len(part)), max(1, len(joined))
        distinct = len(set(part))
        rows.append([*(min(2.0, (size - len(joined.translate(None, c))) / n) for c in CLASSES),
                     distinct / n, sum(a == b for a, b in zip(part, part[1:])) / n, min(3.0, size / n / 6),
                     len(part) / PASSAGE, total / 5, float(len(words) < 20), float(not words)])
    return np.array(rows, np.float32)


@dataclass
class PassageModel:
    """Weights by name; ``encode`` turns traits into encodings, ``gate`` and ``look``
    make the attention, ``weigh`` scores it, ``judge`` scores the weighted encoding."""

    weights: dict[str, np.ndarray]
    prior: float | None = None

    def forward(self, rows: np.ndarray, first: np.ndarray) -> tuple:
        """Log-odds of bags that start at ``first`` in ``rows``, and what the
        gradient needs."""
        w = self.weights
        bag = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(rows))))
        code = np.tanh(rows @ w["encode"] + w["encode_bias"])
        look, gate = np.tanh(code @ w["look"]), 1 / (1 + np.exp(-code @ w["gate"]))
        score = (look * gate) @ w["weigh"]
        share = np.exp(score - np.maximum.reduceat(score, first)[bag])
        share /= np.add.reduceat(share, first)[bag]
        mean = np.add.reduceat(share[:, None] * code, first)
        return mean @ w["judge"] + w["judge_bias"], (bag, code, look, gate, share, mean)

    def probability(self, bags: list[np.ndarray]) -> np.ndarray:
        if self.prior is not None:
            return np.full(len(bags), self.prior)
        first = np.cumsum([0, *(len(b) for b in bags[:-1])])
        return 1 / (1 + np.exp(-self.forward(np.concatenate(bags), first)[0].astype(np.float64)))


def fit_model(bags: list[np.ndarray], labels: np.ndarray, width: int = 16, epochs: int = 30, batch: int = 128,
              rate: float = 0.01, seed: int = 7) -> PassageModel:
    """Learn all weights by gradient steps with adaptive rates (Adam)."""
    if len(set(labels.tolist())) < 2:
        return PassageModel({}, float(labels.mean()) if len(labels) else 0.5)
    random = np.random.default_rng(seed)
    shapes = {"encode": (TRAITS, width), "encode_bias": (width,), "look": (width, width), "gate": (width, width),
              "weigh": (width,), "judge": (width,), "judge_bias": ()}
    model = PassageModel({k: np.asarray(random.normal(0, 0.3, s) if s else 0.0, np.float64) for k, s in shapes.items()})
    w = model.weights
    slow, wide, step = {k: 0 * v for k, v in w.items()}, {k: 0 * v for k, v in w.items()}, 0
    for _ in range(epochs):
        order = random.permutation(len(bags))
        for at in range(0, len(order), batch):
            chosen = order[at:at + batch]
            part = [bags[i] for i in chosen]
            rows, first = np.concatenate(part).astype(np.float64), np.cumsum([0, *(len(b) for b in part[:-1])])
            odds, (bag, code, look, gate, share, mean) = model.forward(rows, first)
            error = (1 / (1 + np.exp(-odds)) - labels[chosen]) / len(chosen)
            to_mean = error[:, None] * w["judge"]
            pull = (code * to_mean[bag]).sum(1)
            to_score = share * (pull - np.add.reduceat(share * pull, first)[bag])
            to_look = to_score[:, None] * w["weigh"] * gate * (1 - look ** 2)
            to_gate = to_score[:, None] * w["weigh"] * look * gate * (1 - gate)
            to_code = share[:, None] * to_mean[bag] + to_look @ w["look"].T + to_gate @ w["gate"].T
            to_code *= 1 - code ** 2
            slopes = {"encode": rows.T @ to_code, "encode_bias": to_code.sum(0), "look": code.T @ to_look,
                      "gate": code.T @ to_gate, "weigh": (look * gate).T @ to_score, "judge": mean.T @ error,
                      "judge_bias": error.sum()}
            step += 1
            for k, slope in slopes.items():
                slow[k] = 0.9 * slow[k] + 0.1 * slope
                wide[k] = 0.999 * wide[k] + 0.001 * slope ** 2
                w[k] = w[k] - rate * (slow[k] / (1 - 0.9 ** step)) / (np.sqrt(wide[k] / (1 - 0.999 ** step)) + 1e-8)
    return model


def learn(docs: DataFrame, labels: DataFrame, held_out, sample: int = 4000, id_col: str = "doc_id",
          text_col: str = "text", label_col: str = "quality") -> PassageModel:
    """Fit the model on at most ``sample`` labelled texts that are not held out, those
    whose ids hash lowest, with all of their passages."""
    chosen = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
              .filter(~held_out(F.col("id"))).filter("id IS NOT NULL AND label IS NOT NULL")
              .groupBy("id").agg(F.max("label").alias("label")).orderBy(F.xxhash64("id"), "id").limit(sample))

    def bags(batches):
        for batch in batches:
            rows = [encode_passages(t).tobytes() for t in batch["text"]]
            yield pd.DataFrame({"id": batch["id"].astype("string"), "label": batch["label"], "bag": rows})

    texts = docs.select(F.col(id_col).alias("id"), utf8(docs, text_col).alias("text")).join(F.broadcast(chosen), "id")
    found = sorted(texts.mapInPandas(bags, "id string, label double, bag binary").collect())
    return fit_model([np.frombuffer(r.bag, np.float32).reshape(-1, TRAITS) for r in found], np.array([r.label for r in found]))


def score(docs: DataFrame, model: PassageModel, held_out, least: float = 0.3, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """(doc_id, held_out, score, predicted) for each row."""
    @F.pandas_udf("double")
    def probability(texts: pd.Series) -> pd.Series:
        return pd.Series(np.concatenate([model.probability([encode_passages(t) for t in texts[i:i + 200]])
                                         for i in range(0, len(texts), 200)] or [[]]), dtype="float64")

    scored = docs.select(F.col(id_col).alias("doc_id"), held_out(F.col(id_col)).alias("held_out"),
                         probability(utf8(docs, text_col)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= least).cast("int"))
