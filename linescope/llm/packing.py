"""Best-fit packing of token sequences, improved by local search.

Documents are encoded once. Pieces that fill a sequence alone need no packing.
The others are dealt evenly into groups of a bounded size; each group is packed
by best fit and then improved by exchanges between underfull sequences. A group
leaves about one sequence underfull, so groups cost next to nothing.

Defined results: a null or empty text is one piece with the end id alone;
repeated rows are packed as rows of their own; a null id is passed through.
"""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linescope.llm.frames import stored, utf8
from linescope.llm.word_ids import piece_ids


def encode_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, with_ids: bool = False,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each text's ids and the end id, cut into pieces of at most ``capacity``.

    ``with_ids`` adds the ids themselves, for writing training sequences."""
    end = np.array([end_id], "<u4").tobytes()
    kept_id = docs.select(F.col(id_col).alias("doc_id")).schema["doc_id"].dataType.simpleString()

    def cut(batches):
        known = piece_ids(tokenizer)
        for batch in batches:
            rows = []
            for key, text in zip(batch["doc_id"], batch["text"]):
                ids = known.joined(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    row = (key, piece, at // 4, len(part) // 4, zlib.crc32(part))
                    rows.append((*row, np.frombuffer(part, "<i4")) if with_ids else row)
            names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
            frame = pd.DataFrame(rows, columns=names)
            yield frame.astype({"doc_id": batch["doc_id"].dtype})

    schema = f"doc_id {kept_id}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select(F.col(id_col).alias("doc_id"), utf8(docs, text_col).alias("text")).mapInPandas(cut, schema)


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Item numbers by bin: longest first, each into the fullest bin with room."""
    bins: list[list[int]] = []
    with_room: dict[int, list[int]] = defaultdict(list)
    rooms = 0  # bit r is set if a bin has room for exactly r more
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        size = lengths[item]
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, len(bins)
            bins.append([])
        bins[chosen].append(item)
        with_room[room - size].append(chosen)
        rooms |= 1 << (room - size)
    return bins


def local_search(bins: list[list[int]], lengths: list[int], capacity: int, rounds: int = 3) -> list[list[int]]:
    """Empty underfull bins by exchanges with fuller ones.

    An exchange gives one or two items of a bin for one item of another, or for
    none. It is made if the other bin has room for the difference and is at least
    as full, so the sum of squared fills rises with each exchange and the search
    ends. From the emptiest bin on, the exchange that moves most is made."""
    items = len(lengths)
    # One row per item, then one per bin that stands for taking nothing from it.
    size = np.array([*lengths, *[0] * len(bins)], np.int64)
    owner = np.empty(len(size), np.int64)
    for b, held in enumerate(bins):
        owner[held] = owner[items + b] = b
    level = np.bincount(owner, size, len(bins)).astype(np.int64)
    for _ in range(rounds):
        sources = [b for b in np.argsort(level, kind="stable") if 0 < level[b] < capacity]
        rows = np.flatnonzero((level[owner] < capacity) & (level[owner] > 0))
        for source in sources:
            while level[source]:
                own = [int(i) for i in rows[owner[rows] == source] if i < items]
                offers = {int(size[i]): (i,) for i in own}
                for k, i in enumerate(own):
                    offers |= {int(size[i] + size[j]): (i, j) for j in own[:k]}
                levels = level[owner[rows]]
                fuller = rows[(owner[rows] != source) & (levels >= level[source]) & (levels < capacity)]
                room = capacity - level[owner[fuller]]
                most, given, taken = 0, (), -1
                for total, offered in offers.items():
                    gains = np.where(total - size[fuller] <= room, total - size[fuller], 0)
                    if len(gains) and gains.max() > most:
                        most, given, taken = int(gains.max()), offered, int(fuller[gains.argmax()])
                if not most:
                    break
                target = owner[taken]
                owner[list(given)] = target
                if taken < items:
                    owner[taken] = source
                level[source] -= most
                level[target] += most
        if all(level[sources]):
            break
    out: list[list[int]] = [[] for _ in bins]
    for i in range(items):
        out[owner[i]].append(i)
    return [b for b in out if b]


def pack(pieces: DataFrame, capacity: int = 2048, group_size: int = 20_000) -> DataFrame:
    """Give each piece a ``sequence_id`` and its ``offset`` in that sequence.

    ``pieces`` is read more than once and must be a stored table. Sequence ids are
    distinct, not dense."""
    numbered = pieces.withColumn("row_number", F.monotonically_increasing_id())
    whole = numbered.filter(F.col("length") == capacity)
    rest = numbered.filter(F.col("length") < capacity)
    groups = max(1, -(-rest.count() // group_size))
    columns = [f for f in pieces.schema.fields]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns) + ", sequence_id long, offset long"

    def arrange(key, frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("row_number", ignore_index=True)
        lengths = frame["length"].tolist()
        bins = local_search(best_fit(lengths, capacity), lengths, capacity)
        order = [i for b in bins for i in b]
        out = frame.iloc[order].drop(columns=["row_number", "pack_group"])
        held = np.repeat(np.arange(len(bins)), [len(b) for b in bins])
        ends = out["length"].groupby(held).cumsum().to_numpy()
        # Odd ids here, even ones for sequences of one whole piece.
        return out.assign(sequence_id=2 * (held * groups + int(key[0])) + 1, offset=ends - out["length"].to_numpy())

    grouped = rest.withColumn("pack_group", F.expr(f"row_number % {groups}"))
    packed = grouped.groupBy("pack_group").applyInPandas(arrange, schema)
    alone = whole.withColumn("sequence_id", F.col("row_number") * 2).withColumn("offset", F.lit(0).cast("long"))
    return packed.unionByName(alone.drop("row_number"))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, with_ids: bool = False,
                   **columns) -> DataFrame:
    """Encode, cut and pack whole texts; one row per piece. Ids are not moved through
    the packing: they join the places that it finds."""
    pieces = encode_pieces(docs, tokenizer, capacity, end_id, with_ids, **columns)
    if not with_ids:
        return pack(stored(pieces, "pieces"), capacity)
    pieces = stored(pieces.withColumn("number", F.monotonically_increasing_id()), "pieces")
    return pack(pieces.drop("ids"), capacity).join(pieces.select("number", "ids"), "number").drop("number")
