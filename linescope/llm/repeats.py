"""Repeated strings inside and across texts, from enhanced suffix arrays.

A string of ``length`` bytes that starts at two places is found as follows.

1. Each start belongs to an anchor: the leftmost smallest 64-byte hash within its
   ``length`` bytes. Equal strings have equal anchors, so all starts that can match
   meet under one anchor hash. Neighbouring starts mostly share an anchor and stay
   together as one segment.
2. Anchors that the corpus holds once are dropped before any text is moved. Equal
   whole texts and equal segments are compared once, with their number of copies.
3. Segments are dealt out by anchor. Each task builds the suffix array of its
   segments with the common-prefix lengths of neighbours, and a stack scan yields
   the interval tree. Intervals whose occurrences differ in the byte to their left
   are maximal repeats. Each occurrence is returned once, with the longest repeat
   that starts there; shorter ones that hold it too are found over ``parent``. So
   the tree is given whole and its rows grow with the occurrences alone. A repeat
   longer than a segment comes as overlapping groups, one per segment.
4. An anchor with very many different surroundings would fill a task. There, equal
   strings of ``length`` bytes are counted by digest with a combinable aggregate.

Defined results: null is the empty text; texts shorter than ``length`` have no
repeats; repeated rows repeat each other's whole text; ids are only passed through.
"""

from __future__ import annotations

import functools
import hashlib

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linescope.llm.frames import stored, utf8

# Long enough that few anchors meet by a common phrase alone.
GRAM = 64
BLOCK = 1 << 18
# Up to so many anchors (8 bytes each) are sent to all tasks.
BROADCAST_ANCHORS = 1_000_000
BASE = 0x9E3779B97F4A7C15


@functools.lru_cache(maxsize=2)
def powers(base: int) -> np.ndarray:
    return np.cumprod(np.full(2 * BLOCK + 4096, base, np.uint64), dtype=np.uint64)


def rolling(data: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of each ``width`` bytes of ``data`` (uint8)."""
    power, inverse = powers(BASE), powers(pow(BASE, -1, 1 << 64))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:len(data)], dtype=np.uint64, out=sums[1:])
    found = (sums[width:] - sums[:-width]) * inverse[:len(data) - width + 1]
    found ^= found >> np.uint64(29)
    found *= np.uint64(0xBF58476D1CE4E5B9)
    return found ^ (found >> np.uint64(32))


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbouring values."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def segments(texts: list[bytes], length: int) -> pd.DataFrame:
    """(row, anchor, start, starts): runs of starts that share an anchor."""
    found, parts, held = [], [], 0

    def flush():
        nonlocal parts, held
        if not parts:
            return
        data = np.frombuffer(b"".join(p[2] for p in parts), np.uint8)
        hashes = rolling(data, GRAM)
        place = np.arange(len(hashes), dtype=np.uint64)
        low = np.uint64((1 << 22) - 1)
        least = smallest((hashes & ~low) | place, length - GRAM + 1) & low
        sizes = np.array([len(p[2]) for p in parts])
        first = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        part = np.repeat(np.arange(len(parts)), sizes)[:len(least)]
        inner = np.arange(len(least)) - first[part]
        valid = inner <= sizes[part] - length
        new = np.ones(len(least), bool)
        new[1:] = (least[1:] != least[:-1]) | (part[1:] != part[:-1])
        at = np.flatnonzero(new & valid)
        run = np.cumsum(new)
        counts = np.bincount(run[valid])[run[at]]
        rows, offsets = np.array([p[0] for p in parts]), np.array([p[1] for p in parts])
        found.append(pd.DataFrame({"row": rows[part[at]], "anchor": hashes[least[at]].view(np.int64),
                                   "start": offsets[part[at]] + inner[at], "starts": counts}))
        parts, held = [], 0

    for row, text in enumerate(texts):
        for at in range(0, len(text) - length + 1, BLOCK):
            part = text[at:at + BLOCK + length - 1]
            if held + len(part) > 2 * BLOCK:
                flush()
            parts.append((row, at, part))
            held += len(part)
    flush()
    return pd.concat(found) if found else pd.DataFrame({"row": [], "anchor": [], "start": [], "starts": []}, dtype="int64")


def maximal_repeats(texts: list[bytes], copies: list[int], length: int) -> list[tuple[int, int | None, int, int, int]]:
    """(group, parent, text number, start, length): each place where a maximal repeat
    of at least ``length`` bytes starts, with the longest one there. The parent is the
    next shorter repeat that all places of the group share; its places are its own and
    those of its children. The start of a text counts as a change to the left. A text
    with copies repeats itself."""
    # Two entries stand for any number of copies.
    number = np.repeat(np.arange(len(texts)), np.minimum(copies, 2))
    sizes = np.array([len(texts[i]) for i in number])
    data = np.frombuffer(b"".join(texts[i] for i in number), np.uint8)
    if len(data) < length:
        return []
    first = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    entry = np.repeat(np.arange(len(number)), sizes)
    at = np.arange(len(data))
    starts = at[at - first[entry] <= sizes[entry] - length]
    prefixes = np.concatenate([rolling(data[a:a + BLOCK + length - 1], length)
                               for a in range(0, len(data) - length + 1, BLOCK)])[starts]
    # Suffixes without a partner, and those whose partners all have the same byte
    # to the left, cannot open a maximal repeat.
    order = np.argsort(prefixes, kind="stable")
    starts, prefixes = starts[order], prefixes[order]
    left = np.where(starts > first[entry[starts]], data[starts - 1].astype(np.int64), 256 + entry[starts])
    bounds = np.flatnonzero(np.concatenate([[True], prefixes[1:] != prefixes[:-1]]))
    varied = np.minimum.reduceat(left, bounds) != np.maximum.reduceat(left, bounds)
    group_sizes = np.diff(np.append(bounds, len(starts)))
    open_ = np.repeat(varied, group_sizes)
    starts, left = starts[open_].tolist(), left[open_].tolist()
    if not starts:
        return []
    whole = data.tobytes()
    stop = (first + sizes).tolist()
    owner = entry[starts].tolist()
    suffixes = [whole[s:stop[e]] for s, e in zip(starts, owner)]
    array = sorted(range(len(starts)), key=suffixes.__getitem__)

    def common(a: bytes, b: bytes) -> int:
        if a[:length] != b[:length]:
            return 0
        low, high = length, min(len(a), len(b))
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
        return low

    group_at: list[int | None] = [None] * len(array)
    sizes_of: dict[int, int] = {}
    parents: dict[int, int] = {}
    orphans: list[tuple[int, int]] = []  # (first position, group) of groups without a parent so far

    def report(size: int, begin: int, end: int) -> None:
        if len({left[i] for i in array[begin:end]}) < 2:
            return
        name = xxhash.xxh64_intdigest(suffixes[array[begin]][:size]) - (1 << 63)
        sizes_of[name] = size
        while orphans and orphans[-1][0] >= begin:
            parents[orphans.pop()[1]] = name
        orphans.append((begin, name))
        for at in range(begin, end):
            if group_at[at] is None:
                group_at[at] = name

    stack: list[tuple[int, int]] = []
    for i in range(1, len(array) + 1):
        shared = common(suffixes[array[i - 1]], suffixes[array[i]]) if i < len(array) else 0
        begin = i - 1
        while stack and stack[-1][0] > shared:
            size, begin = stack.pop()
            report(size, begin, i)
        if shared and (not stack or stack[-1][0] < shared):
            stack.append((shared, begin))
    return list({(name, parents.get(name), int(number[owner[i]]), int(starts[i] - first[owner[i]]), sizes_of[name]): None
                 for name, i in zip(group_at, array) if name is not None})


def union_spans(starts, lengths) -> list[tuple[int, int]]:
    """Joined (from, to) spans; touching spans are one."""
    out: list[list[int]] = []
    for a, n in sorted(zip(starts, lengths)):
        if out and a <= out[-1][1]:
            out[-1][1] = max(out[-1][1], a + n)
        else:
            out.append([a, a + n])
    return [tuple(s) for s in out]


class RepeatSearch:
    """Repeated strings of a table of texts.

    ``rows``: (doc_id, digest, n_bytes) of each row; ``texts``: each text that has
    a repeated anchor, once, by digest. ``crowded`` is the number of different
    segments of an anchor from which on they are counted by digest."""

    def __init__(self, docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text",
                 crowded: int = 10_000, task_segments: int = 2_000):
        if length < 2 * GRAM:
            raise ValueError(f"length must be at least {2 * GRAM}")
        self.length, self.crowded, self.task_segments = length, crowded, task_segments
        own = docs.select(F.col(id_col).alias("doc_id"), utf8(docs, text_col).alias("text"))
        own = own.withColumn("digest", F.unhex(F.sha2("text", 256)))
        digested = own.withColumn("n_bytes", F.octet_length("text").cast("long"))

        def mark(batches):
            for batch in batches:
                found = segments(batch.pop("text").tolist(), length)
                cuts = np.searchsorted(found["row"], np.arange(1, len(batch)))
                for name, column in (("anchors", "anchor"), ("begins", "start"), ("counts", "starts")):
                    batch[name] = pd.Series(np.split(found[column].to_numpy(), cuts), batch.index, dtype=object)
                yield batch

        id_type = own.schema["doc_id"].dataType.simpleString()
        marks = stored(digested.select("doc_id", "digest", "n_bytes", "text").mapInPandas(
            mark, f"doc_id {id_type}, digest binary, n_bytes long, anchors array<long>, begins array<int>, "
                  "counts array<int>"), "anchors")
        self.rows = marks.select("doc_id", "digest", "n_bytes")
        # Each different text once, under a short number that stands for it while anchors are dealt out.
        distinct = stored(marks.groupBy("digest").agg(
            F.count("*").alias("copies"), F.min("doc_id").alias("first_id"),
            F.any_value(F.arrays_zip("anchors", "begins", "counts")).alias("spots"))
            .withColumn("number", F.monotonically_increasing_id()), "distinct-texts")
        spots = distinct.select("number", "copies", F.explode("spots").alias("spot")).select("number", "copies", "spot.*")
        # Written first, so that the join after it can split an anchor with very many places.
        known = stored(spots.groupBy("anchors").agg(F.sum("copies").alias("n")).filter("n > 1").select("anchors"), "known-anchors")
        repeated = spots.drop("copies").join(known, "anchors", "left_semi").groupBy("number").agg(
            F.collect_list(F.struct("anchors", "begins", "counts")).alias("spots"))
        chosen = distinct.drop("spots").join(repeated, "number").drop("number")
        same = (own["digest"] == chosen["digest"]) & own["doc_id"].eqNullSafe(chosen["first_id"])
        self.texts = stored(own.join(chosen, same).select(own["digest"], "text", "copies", "spots"), "repeated-texts")

    def groups(self) -> DataFrame:
        """(repeat, parent, digest, start, length): each occurrence with the longest
        repeat there, once for equal texts; ``repeat`` is a hash of the repeated string."""
        length = self.length

        def cut(*columns):
            def run(batches):
                for batch in batches:
                    rows = []
                    for digest, text, copies, spots in zip(*(batch[c] for c in ("digest", "text", "copies", "spots"))):
                        for spot in spots:
                            at = spot["begins"]
                            part = text[at:at + spot["counts"] + length - 1]
                            name = hashlib.blake2b(part, digest_size=16).digest()
                            rows.append((name, spot["anchors"], digest, at, copies, part))
                    yield pd.DataFrame(rows, columns=["segment", "anchor", "digest", "at", "copies", "part"])[list(columns)]
            return run

        # Cut twice, so that the segments' bytes are kept once for equal ones.
        cuts = self.texts.mapInPandas(cut("segment", "digest", "at"), "segment binary, digest binary, at long")
        distinct = stored(self.texts.mapInPandas(
            cut("segment", "anchor", "copies", "part"), "segment binary, anchor long, copies long, part binary")
            .groupBy("segment", "anchor", "part").agg(F.sum("copies").alias("copies")), "distinct-segments")
        # Few by their definition: at most one for each ``crowded`` segments. Known by all
        # tasks, they spare moving the segments for a join.
        crowds = stored(distinct.groupBy("anchor").count().filter(F.col("count") > self.crowded).select("anchor"), "crowds")
        if crowds.count() <= BROADCAST_ANCHORS:
            crowds = F.broadcast(crowds)
        tasks = max(1, -(-distinct.count() // self.task_segments))

        def search(frame: pd.DataFrame) -> pd.DataFrame:
            found = maximal_repeats(frame["part"].tolist(), frame["copies"].tolist(), length)
            out = pd.DataFrame(found, columns=["repeat", "parent", "row", "from", "length"]).astype(
                {"repeat": "int64", "parent": "Int64", "row": "int64", "from": "int64", "length": "int64"})
            return out.assign(segment=frame["segment"].to_numpy()[out.pop("row")])[["repeat", "parent", "segment", "from", "length"]]

        schema = "repeat long, parent long, segment binary, `from` long, length long"
        calm = distinct.join(crowds, "anchor", "left_anti")
        found = calm.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(tasks))).applyInPandas(search, schema)

        def windows(batches):
            for batch in batches:
                for segment, part, copies in zip(batch["segment"], batch["part"], batch["copies"]):
                    names = [hashlib.blake2b(part[i:i + length], digest_size=16).digest() for i in range(len(part) - length + 1)]
                    yield pd.DataFrame({"name": names, "segment": segment, "from": range(len(names)), "copies": copies})

        single = distinct.join(crowds, "anchor", "left_semi").mapInPandas(
            windows, "name binary, segment binary, `from` long, copies long")
        twice = single.groupBy("name").agg(F.sum("copies").alias("n")).filter("n > 1").select("name")
        counted = single.join(twice, "name").select(F.xxhash64("name").alias("repeat"), F.lit(None).cast("long").alias("parent"), "segment", "from",
                                                    F.lit(length).cast("long").alias("length"))
        everything = found.unionByName(counted).join(cuts.select("segment", "digest", "at"), "segment")
        return everything.select("repeat", "parent", "digest", (F.col("at") + F.col("from")).alias("start"), "length")

    def spans(self) -> DataFrame:
        """(digest, spans): the joined repeated spans of each text that has any."""
        @F.pandas_udf("array<struct<`from`:long,`to`:long>>")
        def union(parts: pd.Series) -> pd.Series:
            return pd.Series([[{"from": a, "to": b} for a, b in union_spans([p["start"] for p in x], [p["length"] for p in x])]
                              for x in parts])

        parts = self.groups().select("digest", "start", "length").groupBy("digest", "start").agg(F.max("length").alias("length"))
        return parts.groupBy("digest").agg(F.collect_list(F.struct("start", "length")).alias("parts")).select(
            "digest", union("parts").alias("spans"))


def without(text: bytes, spans) -> bytes:
    """What is left of a text without the spans."""
    kept, at = [], 0
    for span in spans:
        kept.append(text[at:span["from"]])
        at = span["to"]
    return b"".join([*kept, text[at:]])


def removal_report(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text", **limits) -> DataFrame:
    """What removing all repeated strings takes from each row: bytes, spans and a
    digest of the rest."""
    search = RepeatSearch(docs, length, id_col, text_col, **limits)

    def rest(batches):
        for batch in batches:
            left = [without(t, s) for t, s in zip(batch["text"], batch["spans"])]
            yield pd.DataFrame({"digest": batch["digest"], "left_bytes": [len(x) for x in left],
                                "n_spans": [len(s) for s in batch["spans"]],
                                "kept_sha256": [hashlib.sha256(x).hexdigest() for x in left]})

    cut = search.texts.join(search.spans(), "digest").select("digest", "text", "spans").mapInPandas(
        rest, "digest binary, left_bytes long, n_spans long, kept_sha256 string").dropDuplicates(["digest"])
    return search.rows.join(cut, "digest", "left").select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.coalesce("left_bytes", "n_bytes")).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0).cast("long")).alias("n_spans"),
        F.coalesce("kept_sha256", F.lower(F.hex("digest"))).alias("kept_sha256"))


def remove_repeats(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text", **limits) -> DataFrame:
    """The rows with all repeated strings cut out of their texts. Rows without any
    are unchanged. A character is cut only if all of its bytes repeat. Rows left
    without a word are dropped."""
    search = RepeatSearch(docs, length, id_col, text_col, **limits)

    @F.pandas_udf("string")
    def rest(texts: pd.Series, spans: pd.Series) -> pd.Series:
        def inner(text, found):
            data, out = text.encode(), []
            for span in found:
                a, b = span["from"], span["to"]
                while a < b and data[a] & 0xC0 == 0x80:
                    a += 1
                while b > a and b < len(data) and data[b] & 0xC0 == 0x80:
                    b -= 1
                out.append({"from": a, "to": b})
            return without(data, out).decode()
        return pd.Series([inner(t, s) for t, s in zip(texts, spans)])

    found = search.spans().withColumnRenamed("spans", "repeated_spans").withColumnRenamed("digest", "repeated_digest")
    joined = docs.join(found, F.unhex(F.sha2(utf8(docs, text_col), 256)) == found["repeated_digest"], "left")
    cut = joined.filter("repeated_spans IS NOT NULL").withColumn(text_col, rest(F.col(text_col), F.col("repeated_spans")))
    cut = cut.filter(F.col(text_col).rlike(r"[^\x20\x09-\x0D]"))
    return joined.filter("repeated_spans IS NULL").select(docs.columns).unionByName(cut.select(docs.columns))
