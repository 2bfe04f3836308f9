"""The last stage of the corpus pipeline returns what it packs."""

import corpus_pipeline
from tokenizers import Tokenizer

from linescope.llm.queries import tokenizer_file


def test_packed_sequences_carry_their_tokens(spark):
    docs = spark.createDataFrame([(1, "some words to pack"), (2, "and some more")], "doc_id long, text string")
    library = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    got = {r.doc_id: r.ids for r in corpus_pipeline.packed_sequences(spark, docs, "").collect()}
    assert got == {r.doc_id: library.encode(r.text, add_special_tokens=False).ids + [0] for r in docs.collect()}
