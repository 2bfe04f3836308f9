"""Alignment of two tokenizers over a corpus: which of their tokens cover the same text.

One tokenizer is byte-level, the other splits into pieces and marks spaces. Where
tokens of both end at the same byte, the text is cut into groups; tokens that share a
group are linked. A pair of ids counts once for every document that holds it linked.

Texts are shuffled whole, so that each distinct text is tokenized and aligned once; its
pairs weigh as much as it has copies. The counts of a chunk of texts' own pairs are then
brought back to the chunk, and the measures to the documents by the text's digest.

Defined results: texts that are null, empty, or not given back byte by byte by both
tokenizers have no tokens, and their measures are zero; repeated rows get equal results
and count as documents of their own; ids are only passed through.
"""

from __future__ import annotations

import functools
import hashlib
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from linescope.llm.frames import stored, utf8
from linescope.llm.word_ids import byte_letters

#: How byte-level tokenizers of this family split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_OTHER, _LATIN = r"[\S\x1c-\x1f]", "A-Za-zÀ-ÖØ-öø-ÿ"
#: Units end where no token of either tokenizer reaches on: after a word of Latin letters
#: with punctuation or white space behind it, before a space, and after a single line break.
UNITS = re.compile(rf"(?s) ?[{_LATIN}]+(?=[^\w>▁]|\Z)|.+?(?:(?<={_OTHER})(?= )|(?<={_OTHER}\n)(?={_OTHER})|\Z)")
#: Pieces that would reach over the end of a unit.
OVER = re.compile(rf"[^▁]▁|\n|[{_LATIN}][^\w>▁]")
MARK = "▁"
MANY = 1 << 22
CHUNK_BITS = 9
MEASURES = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
ALIGNED = ("digest string, copies long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "pairs array<long>, times array<long>")


def byte_level(path: str) -> tuple[tiktoken.Encoding, list[bytes]]:
    """The tokenizer of a byte-level vocabulary without its special tokens, and the
    bytes of each id. Ids are in the order in which their bytes were merged."""
    held = Tokenizer.from_file(path)
    letters, special = {c: b for b, c in byte_letters().items()}, held.get_added_tokens_decoder()
    entries = [b"" if i in special else bytes([letters[c] for c in held.id_to_token(i)]) for i in range(held.get_vocab_size())]
    ranks = {entry: i for i, entry in enumerate(entries) if entry}
    return tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), entries


def distinct_ids(ids: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each group's distinct ids, their groups, and how often each occurs there."""
    held, times = np.unique(groups << 32 | ids, return_counts=True)
    return held & 0xFFFFFFFF, held >> 32, times


class Aligner:
    """Aligns texts under two tokenizers. The ids of the units of the last ``room`` to
    twice as many misses are held, so that common words are tokenized once."""

    def __init__(self, byte_tokenizer: str, piece_tokenizer: str, room: int = 200_000):
        (self.a, a_bytes), self.b = byte_level(byte_tokenizer), SentencePieceProcessor(model_file=piece_tokenizer)
        pieces = [(self.b.id_to_piece(i), self.b.is_byte(i)) for i in range(self.b.get_piece_size())]
        if over := [piece for piece, one in pieces if not one and OVER.search(piece)]:
            raise ValueError(f"pieces reach over the end of a word: {over[:5]}")
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if one else piece.replace(MARK, " ").encode() for piece, one in pieces]
        self.a_sizes, self.b_sizes = (np.array([len(x) for x in part]) for part in (a_bytes, self.b_bytes))
        # Each id as it is written before another one of its group, and at the end.
        self.a_written = np.array([[f"{i}{end}" for i in range(len(a_bytes))] for end in ",|"], object)
        self.b_written = np.array([[f"{i}{end}" for i in range(len(pieces))] for end in ",;"], object)
        self.room, self.old, self.new = room, {}, {}

    def learn(self, units: set[str]) -> None:
        """Hold the ids of both tokenizers for each unit."""
        if len(self.new) > self.room:
            self.old, self.new = self.new, {}
        missing = []
        for unit in units.difference(self.new):
            if unit in self.old:
                self.new[unit] = self.old[unit]
            else:
                missing.append(unit)
        # The piece tokenizer puts a space before each text; a line break keeps it off the unit.
        for unit, b in zip(missing, self.b.encode(["\n" + u for u in missing], num_threads=1)):
            a = self.a.encode(unit, disallowed_special=())
            self.new[unit] = array("i", a).tobytes(), array("i", b[2:]).tobytes()

    def align_all(self, texts: Iterable[bytes]) -> Iterator[tuple | None]:
        """What ``align`` finds for each text."""
        split = [UNITS.findall(" " + text.decode()) for text in texts]
        self.learn(set().union(*split))
        for text, units in zip(texts, split):
            a, b = (np.frombuffer(b"".join(part), np.int32).astype(np.int64) for part in zip(*[self.new[u] for u in units]))
            yield self.align(text, a, b)

    def align(self, text: bytes, a: np.ndarray, b: np.ndarray) -> tuple | None:
        """((n_a, n_b, n_groups), pairs, times, written groups) from a text's ids, or None if the
        pieces do not give it back, as bytes always do. A pair is an id of each in one
        number."""
        if b"".join([self.b_bytes[i] for i in b.tolist()]) != b" " + text:
            return None
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        ends = np.zeros(a_ends[-1] + 1, np.int64)
        ends[a_ends] += 1
        ends[b_ends] += 1
        a_last, b_last = ends[a_ends] == 2, ends[b_ends] == 2
        a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
        a_until, b_until = np.cumsum(np.bincount(a_group)), np.cumsum(np.bincount(b_group))
        sizes = len(a), len(b), len(a_until)
        # The ids in the order of writing: each group's of the first, then of the second tokenizer.
        written = np.empty(len(a) + len(b), object)
        written[np.arange(len(a)) + np.concatenate([[0], b_until])[a_group]] = self.a_written[a_last.astype(int), a]
        written[np.arange(len(b)) + a_until[b_group]] = self.b_written[b_last.astype(int), b]

        # Groups are short, except in odd texts; there ids are counted before they are paired.
        a_times, b_times = np.ones(len(a), np.int64), np.ones(len(b), np.int64)
        if np.bincount(a_group) @ np.bincount(b_group) > MANY:
            (a, a_group, a_times), (b, b_group, b_times) = distinct_ids(a, a_group), distinct_ids(b, b_group)
        b_counts = np.bincount(b_group)
        partners, first = b_counts[a_group], (np.cumsum(b_counts) - b_counts)[a_group]
        x = np.repeat(np.arange(len(a)), partners)
        y = np.arange(len(x)) + np.repeat(first - np.cumsum(partners) + partners, partners)
        pairs, at = np.unique(a[x] << 32 | b[y], return_inverse=True)
        times = np.bincount(at, a_times[x] * b_times[y]).astype(np.int64)
        return sizes, pairs, times, "".join(written.tolist())[:-1]


@functools.lru_cache(maxsize=1)
def aligner(byte_tokenizer: str, piece_tokenizer: str) -> Aligner:
    """The worker's aligner, kept from task to task."""
    return Aligner(byte_tokenizer, piece_tokenizer)


def align_texts(texts: DataFrame, byte_tokenizer: str, piece_tokenizer: str) -> DataFrame:
    """Each distinct text's digest, number of copies, own measures and linked pairs."""
    def measure(batches):
        known = aligner(byte_tokenizer, piece_tokenizer)
        for batch in batches:
            rows = []
            for text, copies, found in zip(batch["text"], batch["copies"], known.align_all(batch["text"])):
                if found:
                    sizes, pairs, times, groups = found
                    rows.append((hashlib.sha256(text).hexdigest(), copies, *sizes, int(times.sum()),
                                 hashlib.sha256(groups.encode()).hexdigest(), pairs, times))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in ALIGNED.split(", ")])

    distinct = texts.groupBy("text").agg(F.count("*").alias("copies"))
    return distinct.filter(F.octet_length("text") > 0).mapInPandas(measure, ALIGNED)


def weigh(key, texts: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
    """``n_best`` and ``count_sum`` of a chunk's texts, from the counts of its pairs."""
    counts = counts.sort_values("pair")
    starts = np.cumsum([0, *texts["pairs"].map(len)])[:-1]
    times = np.concatenate(texts["times"].to_list())
    at = np.searchsorted(counts["pair"].to_numpy(), np.concatenate(texts["pairs"].to_list()))
    return texts[["digest"]].assign(n_best=np.add.reduceat(times * counts["best"].to_numpy()[at], starts),
                                    count_sum=np.add.reduceat(times * counts["documents"].to_numpy()[at], starts))


def pair_counts(held: DataFrame) -> DataFrame:
    """(pair, documents, best): in how many documents each pair is linked, and 1 if no
    other pair of its first id is in more. Takes the pairs of parts of the corpus."""
    counts = held.groupBy("pair").agg(F.sum("documents").alias("documents"))
    counts = stored(counts.withColumn("a", F.shiftright("pair", 32)), "pair-counts")
    most = counts.groupBy("a").agg(F.max("documents").alias("most"))
    return counts.join(most, "a").select("pair", "documents", (F.col("documents") == F.col("most")).cast("long").alias("best"))


def token_links(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) for each
    row. The first tokenizer is the byte-level one. ``n_best`` counts the links whose
    pair is in as many documents as any pair of its first id, ``count_sum`` adds up the
    documents of all links."""
    texts = docs.select(F.col(id_col).alias("doc_id"), utf8(docs, text_col).alias("text"))
    aligned = align_texts(texts, byte_tokenizer, piece_tokenizer)
    chunk = F.shiftright(F.monotonically_increasing_id(), CHUNK_BITS)
    aligned = stored(aligned.withColumn("chunk", chunk), "aligned-texts")

    held = aligned.select("chunk", "copies", F.explode("pairs").alias("pair"))
    held = stored(held.groupBy("chunk", "pair").agg(F.sum("copies").alias("documents")), "chunk-pairs")
    counts = held.select("chunk", "pair").join(pair_counts(held), "pair")
    weighed = (aligned.select("chunk", "digest", "pairs", "times").groupBy("chunk").cogroup(counts.groupBy("chunk"))
               .applyInPandas(weigh, "digest string, n_best long, count_sum long"))

    measures = aligned.drop("chunk", "copies", "pairs", "times").join(weighed, "digest")
    found = texts.select("doc_id", F.sha2("text", 256).alias("digest")).join(measures, "digest", "left")
    return found.select("doc_id", *[F.coalesce(m, F.lit(0)).cast("long").alias(m) for m in MEASURES],
                        F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
