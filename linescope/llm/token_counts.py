"""Token counts of whole texts, kept in a cache of digests.

A count depends only on the text and the tokenizer's version. The cache holds one
count per text digest in a folder per tokenizer digest. Texts are joined to it by
digest, each text it lacks is encoded once, and the new counts are appended. Give a
standing folder as ``cache`` to encode only what is new in later runs.

Defined results: a null text is empty and has no tokens; repeated rows get equal
results; ids are only passed through.
"""

from __future__ import annotations

import hashlib
from pathlib import Path

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linescope.llm.frames import stored, utf8
from linescope.llm.word_ids import piece_counts
from linescope.session import run_dir

CACHE = "digest binary, n_tokens long"


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 1024, cache: str | None = None,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for each row."""
    spark = docs.sparkSession
    version = hashlib.sha256(Path(tokenizer).read_bytes()).hexdigest()[:32]
    folder = f"{cache or run_dir(spark, 'token-counts')}/{version}"
    # An empty append makes the folder if it is new.
    spark.createDataFrame([], CACHE).write.mode("append").parquet(folder)
    known = spark.read.schema(CACHE).parquet(folder)

    texts = docs.select(F.col(id_col).alias("doc_id"), utf8(docs, text_col).alias("text"))
    texts = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
    rows = stored(texts.select("doc_id", "digest", F.octet_length("text").cast("long").alias("n_bytes")), "text-digests")
    missing = (rows.groupBy("digest").agg(F.min("doc_id").alias("first_id")).join(known, "digest", "left_anti")
               .withColumnRenamed("digest", "missing_digest"))

    def count(batches):
        held = piece_counts(tokenizer)
        for batch in batches:
            totals = [held.total(t.decode()) for t in batch["text"]]
            yield pd.DataFrame({"digest": batch["digest"], "n_tokens": totals})

    new = texts.join(missing, (texts["digest"] == missing["missing_digest"])
                     & texts["doc_id"].eqNullSafe(missing["first_id"]), "left_semi")
    new.select("digest", "text").mapInPandas(count, CACHE).dropDuplicates(["digest"]).write.mode("append").parquet(folder)

    counts = spark.read.schema(CACHE).parquet(folder).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    return rows.join(counts, "digest").select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
