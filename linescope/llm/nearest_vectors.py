"""Exact nearest vectors by inner product, over a file of vector approximations.

Components are scaled and rounded down to integers. An approximation holds one byte a
component: the cell it lies in. Each block of vectors has its own cells, with about
equally many of its values in each. Scanning the cells bounds every score from below
and above. Only vectors whose upper bound reaches a query's k-th best lower bound can
be among its results. Of these, exact vectors are read from the highest bound down,
until the k-th result is certain.

Equal vectors score alike and ties go to the smaller id, so of each group of equal
vectors no more than the k + 1 smallest ids can be in any result. They are found by a
ranked window, which keeps no group whole, and queries with equal vectors are searched
once.

Defined results: vectors that are null, empty, or hold a null or non-finite component
take no part; repeated rows count once; vectors are compared with those of their own
length; rows with a null id are found but ask nothing. Scores must fit into 64 bits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linescope.llm.frames import stored

BLOCK = 10_000
ASKED = 256
SLICES = 64


def integer_vectors(vectors: DataFrame, scale: int, id_col: str, vector_col: str) -> DataFrame:
    """(vec_id, v) of the rows that take part."""
    whole = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.filter(whole & (F.size(vector_col) > 0))
    return rows.select(F.col(id_col).alias("vec_id"),
                       F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)).alias("v"))


def by_length(batches: Iterator[pd.DataFrame], size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and matrices of at most ``size`` vectors of one length."""
    for batch in batches:
        for _, rows in batch.groupby(batch["v"].map(len)):
            for at in range(0, len(rows), size):
                part = rows[at:at + size]
                yield part["row"].to_numpy(), np.stack(part["v"].to_numpy())


def approximations(batches: Iterator[pd.DataFrame], cells: int) -> Iterator[pd.DataFrame]:
    """One row a block: each component's cell, and the least and greatest value of
    every cell of every dimension."""
    for rows, values in by_length(batches, BLOCK):
        ranked = np.sort(values, axis=0)
        marks = ranked[np.linspace(0, len(values) - 1, cells).astype(int)]
        found = np.stack([np.searchsorted(m, v, "right") - 1 for m, v in zip(marks.T, values.T)], 1)
        # The values of a cell lie from its mark to the last value under the next mark.
        last = np.stack([r[np.searchsorted(r, m[1:], "left") - 1] for m, r in zip(marks.T, ranked.T)], 1)
        highs = np.maximum(marks, np.concatenate([last, ranked[-1:]]))
        yield pd.DataFrame({"width": [values.shape[1]], "rows": [rows.astype("<i8").tobytes()],
                            "cells": [found.astype(np.uint8).tobytes()], "lows": [marks.astype("<f8").tobytes()],
                            "highs": [highs.astype("<f8").tobytes()]})


def question_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows, values in by_length(batches, ASKED):
        yield pd.DataFrame({"width": [values.shape[1]], "asked": [rows.astype("<i8").tobytes()],
                            "values": [values.astype("<f8").tobytes()]})


def reachable(rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The rows whose upper bound reaches their query's k-th best lower bound."""
    ranked = rows.sort_values("lower", ascending=False)
    least = ranked[ranked.groupby("query").cumcount() == k - 1].set_index("query")["lower"]
    return rows[rows["upper"] >= rows["query"].map(least).fillna(-np.inf)]


def bounds(k: int) -> Callable:
    """Scans the cells of blocks for a block of queries and keeps, for each query, what
    can still be among its k best of all blocks that follow each other with these queries."""
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, kept = None, None
        for batch in batches:
            for pair in batch.itertuples():
                numbers = np.frombuffer(pair.rows, "<i8")
                cells = np.frombuffer(pair.cells, np.uint8).reshape(len(numbers), -1)
                low, high = (np.take_along_axis(np.frombuffer(x, "<f8").reshape(-1, pair.width), cells.astype(np.intp), 0)
                             for x in (pair.lows, pair.highs))
                asked = np.frombuffer(pair.asked, "<i8")
                values = np.frombuffer(pair.values, "<f8").reshape(len(asked), -1)
                up, down = np.maximum(values, 0), np.minimum(values, 0)
                # Sums of large integers are rounded; the slack keeps the bounds safe.
                slack = np.abs(values).sum(1, keepdims=True) * max(np.abs(low).max(), np.abs(high).max()) * 2.0 ** -44
                upper = up @ high.T + down @ low.T + slack
                lower = up @ low.T + down @ high.T - slack
                place = max(len(numbers) - k, 0)
                least = np.partition(lower, place, axis=1)[:, place:place + 1] if len(numbers) >= k else -np.inf
                q, c = np.nonzero(upper >= least)
                found = pd.DataFrame({"query": asked[q], "row": numbers[c], "lower": lower[q, c], "upper": upper[q, c]})
                if pair.asked == at:
                    kept = reachable(pd.concat([kept, found]), k)
                    continue
                if kept is not None:
                    yield kept
                at, kept = pair.asked, found
        if kept is not None:
            yield kept
    return scan


def kth_best(rows: DataFrame, score: str, k: int, name: str) -> DataFrame:
    """(query, name): the k-th highest value of each query; none for queries with fewer."""
    order = Window.partitionBy("query").orderBy(F.desc(score), "row")
    best = rows.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= k)
    return best.filter(F.col("place") == k).select("query", F.col(score).alias(name))


def read_exact(found: DataFrame, vectors: DataFrame, queries: DataFrame) -> DataFrame:
    """(query, row, vec_id, score) with scores from the exact vectors."""
    product = F.aggregate(F.zip_with("asked", "v", lambda a, b: a * b), F.lit(0).cast("long"), lambda s, x: s + x)
    asked = queries.select(F.col("row").alias("query"), F.col("v").alias("asked"))
    return found.join(vectors.hint("merge"), "row").join(asked.hint("merge"), "query").select("query", "row", "vec_id", product.alias("score"))


def search(vectors: DataFrame, queries: DataFrame, k: int, cells: int = 256) -> DataFrame:
    """(query, row, vec_id, score): at least the k best vectors of each query, with all
    that tie with the k-th. Both tables hold (row, v), ``vectors`` also ``vec_id``; they
    are read more than once and must be stored tables."""
    held = vectors.select("row", "v").mapInPandas(
        lambda batches: approximations(batches, cells), "width int, rows binary, cells binary, lows binary, highs binary")
    held = stored(held, "approximations")
    asked = queries.select("row", "v").mapInPandas(question_blocks, "width int, asked binary, values binary")
    # Every block of queries goes to each slice of the blocks of vectors. The slices do not
    # grow in number with the vectors, nor do the copies of the queries. Both sides are
    # shuffled, since copies of all queries are too much to broadcast.
    slices = min(SLICES, max(1, held.count()))
    held = held.withColumn("slice", F.pmod(F.xxhash64("rows"), F.lit(slices)).cast("int"))
    asked = asked.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
    held, asked = (side.repartition(2 * slices, "slice", "width") for side in (held, asked))
    near = asked.join(held.hint("merge"), ["slice", "width"]).mapInPandas(
        bounds(k), "query long, row long, lower double, upper double")
    near = stored(near, "bounds")

    possible = near.join(kth_best(near, "lower", k, "least"), "query", "left")
    possible = possible.filter(F.col("least").isNull() | (F.col("upper") >= F.col("least")))
    order = Window.partitionBy("query").orderBy(F.desc("upper"), "row")
    possible = stored(possible.select("query", "row", "upper", F.row_number().over(order).alias("place")), "possible")
    first = stored(read_exact(possible.filter(F.col("place") <= k), vectors, queries), "first-read")
    later = possible.filter(F.col("place") > k).join(kth_best(first, "score", k, "reached"), "query")
    return first.unionByName(read_exact(later.filter(F.col("upper") >= F.col("reached")), vectors, queries))


def nearest_vectors(vectors: DataFrame, asks: Callable[[Column], Column], k: int = 5, scale: int = 256,
                    cells: int = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the k highest scores among all other rows, for
    each row whose id satisfies ``asks``."""
    rows = stored(integer_vectors(vectors, scale, id_col, vector_col), "integer-vectors")
    same = Window.partitionBy("v").orderBy("vec_id")
    kept = rows.withColumn("place", F.dense_rank().over(same)).filter(F.col("place") <= k + 1)
    kept = kept.groupBy("v", "vec_id").count().select("v", "vec_id", F.monotonically_increasing_id().alias("row"))
    asking = rows.filter(asks(F.col("vec_id"))).distinct()
    questions = stored(asking.select("v").distinct().withColumn("row", F.monotonically_increasing_id()), "questions")

    found = search(stored(kept, "candidates"), questions, k + 1, cells)
    asking = asking.select(F.col("vec_id").alias("query_id"), "v").join(questions.hint("merge"), "v").drop("v")
    pairs = asking.join(found.withColumnRenamed("row", "found"), F.col("row") == F.col("query"))
    pairs = pairs.filter(~F.col("vec_id").eqNullSafe(F.col("query_id")))
    order = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id")
    ranked = pairs.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
