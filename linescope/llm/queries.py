"""Corpus queries over a folder of tables, with production parameters.

Each takes ``(spark, folder)``. Tokenizer files lie in the folder that the
``tokenizers`` argument or the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linescope.llm import (class_model, contamination, line_labels, near_copies, packing, passage_attention, repeats,
                           web_archives)
from linescope.llm import fill_in_middle as middles
from linescope.llm import main_text as pages
from linescope.llm import nearest_vectors as nearest
from linescope.llm import token_counts as counts
from linescope.llm import token_links as links
from linescope.llm.frames import read, utf8


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of each document, and whether to keep it."""
    docs = read(spark, folder, "documents")
    return line_labels.quality_report(docs, line_labels.learn_field(docs, read(spark, folder, "labels")))


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into training sequences of at most 2048 tokens."""
    return packing.pack_documents(read(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json", tokenizers))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document and the group of near copies it belongs to."""
    return near_copies.near_copy_groups(read(spark, folder, "documents"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What removing every string of 200 bytes that occurs twice takes from each document."""
    return repeats.removal_report(read(spark, folder, "documents"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and its place."""
    return contamination.find_passages(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token count of each document, and whether it exceeds 1024 tokens."""
    return counts.token_counts(read(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizers))


def main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article of each web page."""
    return pages.extract(read(spark, folder, "pages"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Web pages written to archives, as read back from them."""
    return web_archives.archive_round_trip(read(spark, folder, "pages"))


def one_in(parts: int, rest: int):
    """Whether an id's checksum leaves ``rest`` when divided by ``parts``; false for null ids."""
    return lambda key: F.coalesce(F.crc32(key.cast("string").cast("binary")) % parts == rest, F.lit(False))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document, learned from labels outside of the held-out fifth."""
    docs, held_out = read(spark, folder, "documents"), one_in(5, 0)
    model = passage_attention.learn(docs, read(spark, folder, "labels"), held_out)
    return passage_attention.score(docs, model, held_out)


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document under a class model and under word counts,
    both learned from the documents outside of a held-out seventh."""
    return class_model.score_texts(read(spark, folder, "documents"), one_in(7, 2))


def filled_middles(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is cut and rearranged for learning to fill in its middle, with
    digests of the output and of the text that it gives back."""
    made = middles.fill_in_middle(read(spark, folder, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(middles.restored(), 256).alias("restored_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five most similar other vectors of every fiftieth vector."""
    return nearest.nearest_vectors(read(spark, folder, "embeddings"), lambda key: key % 50 == 0)


def token_links(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in each document."""
    return links.token_links(read(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizers),
                             tokenizer_file("piece_bpe_32k.model", tokenizers))
