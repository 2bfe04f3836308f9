"""Near copies by SimHash fingerprints and a byte-position inverted index.

Two 64-bit fingerprints that differ in at most r bits share at least 8 - r of
their eight bytes, each at its own position. The index lists distinct fingerprints
by the bytes at their positions. Single bytes would list a 256th of a corpus each.
So the eight positions are cut into r + 2 parts and each list names two whole
parts, at least two of which every linked pair shares. The pairs that meet in a
list have their shared positional bytes tallied; those reaching the guaranteed
minimum are verified bit by bit.

A list longer than ``long_list`` would pair too many. Its fingerprints are linked
over midpoints instead: fingerprints are within two bits exactly if some value is
within one bit of both. Both ways find every link's component.

Defined results: texts without words have fingerprint zero and are linked like any
other; repeated rows get equal results; rows with a null id keep it and never name
a component, unless all of its rows have null ids.
"""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linescope.llm.frames import stored, utf8
from linescope.operators.components import components

SEED = 42
PART = 1 << 18


def fingerprint(text: bytes, size: int = 3) -> int:
    """SimHash of a text's word shingles, as a signed 64-bit number."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = list(accumulate((len(w) + 1 for w in words), initial=0))
    spans = list(zip(ends, ends[size:])) or [(0, len(line) + 1)]
    counts = np.zeros(64, np.int64)
    digest = xxhash.xxh64_digest
    for at in range(0, len(spans), PART):
        joined = b"".join([digest(line[a:b - 1], SEED) for a, b in spans[at:at + PART]])
        counts += np.unpackbits(np.frombuffer(joined, np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(spans)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, size: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, size) for t in texts], dtype="int64")

    return docs.select(F.col(id_col).alias("doc_id"), of(utf8(docs, text_col)).alias("print"))


def position_lists(distance: int) -> list[int]:
    """Masks of the positional bytes that name a list: two of distance + 2 parts."""
    parts = np.array_split(np.arange(8), distance + 2)
    masks = [sum(255 << 8 * int(i) for i in part) for part in parts]
    signed = [a | b for a, b in combinations(masks, 2)]
    return [m - (1 << 64) if m >> 63 else m for m in signed]


def links(prints: DataFrame, distance: int = 2, long_list: int = 64) -> DataFrame:
    """Links (a, b) that join every two of the distinct ``print`` values within
    ``distance`` bits, directly or over others that are linked as closely."""
    if not 0 <= distance <= 2:
        raise ValueError("distance must be 0, 1 or 2")
    lists = F.array(*[F.struct(F.lit(i).alias("slot"), F.col("print").bitwiseAND(F.lit(m)).alias("bytes"))
                      for i, m in enumerate(position_lists(distance))])
    index = prints.select("print", F.explode(lists).alias("at")).select("print", "at.*")
    lengths = index.groupBy("slot", "bytes").agg(F.count("*").alias("n")).filter("n > 1")
    index = stored(index.join(lengths, ["slot", "bytes"]), "positions")

    short = index.filter(F.col("n") <= long_list)
    pairs = (short.select("slot", "bytes", F.col("print").alias("a"))
             .join(short.select("slot", "bytes", F.col("print").alias("b")), ["slot", "bytes"]).filter("a < b"))
    apart = F.col("a").bitwiseXOR(F.col("b"))
    shared = sum((apart.bitwiseAND(F.lit(m)) == 0).cast("int")
                 for m in [255 << 8 * i for i in range(7)] + [-(1 << 56)])
    near = pairs.filter(shared >= 8 - distance).filter(F.bit_count(apart) <= distance).select("a", "b")

    crowded = index.filter(F.col("n") > long_list).select("print").distinct()
    bits = F.array(F.lit(0).cast("long"), *[F.lit((1 << i) - (1 << 64) if i == 63 else 1 << i) for i in range(64)])
    around = crowded.select("print", F.explode(bits).alias("bit"))
    middles = around.groupBy(F.col("print").bitwiseXOR(F.col("bit")).alias("middle")).agg(
        F.collect_list("print").alias("members"))  # at most 65, the values within one bit
    hub = F.array_min("members") if distance == 2 else F.when(F.array_contains("members", F.col("middle")), F.col("middle"))
    over = middles.filter(F.size("members") > 1).select(hub.alias("b"), F.explode("members").alias("a")).filter("a <> b")
    return near.unionByName(over) if distance else near


def near_copy_groups(docs: DataFrame, size: int = 3, distance: int = 2, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id) for each row; the component is named
    by the smallest id reachable over links."""
    prints = stored(fingerprints(docs, size, id_col, text_col), "fingerprints")
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    roots = components(links(distinct.select("print"), distance)).withColumnRenamed("node", "print")
    named = distinct.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    least = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = named.select("print", "root").join(least, "root").select("print", "component_id")
    return prints.join(labels, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, size: int = 3, distance: int = 2, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """One row of each component: of those with its smallest id, the first. Rows are
    told apart by numbers of their own, so different texts that share an id or have
    none all stay."""
    row = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"),
                   F.monotonically_increasing_id().alias("number"))
    numbered = stored(docs.withColumn("numbered_row", row), "numbered-texts")
    groups = near_copy_groups(numbered, size, distance, "numbered_row", text_col)
    kept = groups.filter("doc_id = component_id").select(F.col("doc_id.number").alias("kept_number"))
    return numbered.join(kept, F.col("numbered_row.number") == F.col("kept_number"), "left_semi").drop("numbered_row")
