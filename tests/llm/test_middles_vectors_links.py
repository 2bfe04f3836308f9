"""Rearranged texts, nearest vectors and linked tokens against brute-force versions,
over small made-up rows."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from linescope.llm import fill_in_middle as middles
from linescope.llm import nearest_vectors as nearest
from linescope.llm import token_links as links
from linescope.llm.queries import tokenizer_file
from linescope.llm.word_ids import byte_letters

SCHEMA = "doc_id long, text string, output string, digest string, n long"
ALPHABET = ["the", "The", "it's", "ünï", "çödé", "東京タワー", "🤦🏼‍♂️", "<|endoftext|>", "<s>", "<0x0A>", "<P", "3.14", "x" * 40,
            " ", "  ", "\n", "\r\n", "\t", "\xa0", "\x1c", "　", ";\r", "á", "\x85", ")", ","]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with every kind of white space, marks of the formats, and copies."""
    rng = random.Random(3)
    mixed = ["".join(rng.choice(ALPHABET) + rng.choice(["", " "]) for _ in range(rng.randrange(1, 40))) for _ in range(300)]
    plain = [" ".join(rng.choice(["the", "cat", "sat", "on", "matting,"]) for _ in range(30)) for _ in range(20)]
    odd = [None, "", " ", "\n", " a ", "a ", "▁a", "a <P> b", "é" * 70_000 + "the end", "ab" * 40_000, "日" * 30_000 + "x" * 70_000]
    return mixed + plain + plain[:9] + odd


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "k", "d", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[5], (None, texts[6], None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_boundaries_find_every_code_point(texts):
    for text in filter(None, texts):
        known = middles.Boundaries(text.encode())
        assert len(known) == len(text)
        for k in {0, 1, len(text) // 2, len(text) - 1, len(text)} & set(range(len(text) + 1)):
            assert known.select(k) == len(text[:k].encode())


def test_each_kind_of_container_is_used():
    rng = random.Random(1)
    mixed = "".join(rng.choice("aé") for _ in range(60_000)).encode()[:middles.SPAN]
    wide = "🤦".encode() * 9_000 + "aé".encode() * 300
    kinds = [type(middles.container(x)[1]) for x in (b"a" * 900, mixed, "日本".encode() * 5_000, "é".encode() * 900)]
    assert kinds == [middles.Runs, middles.Bits, middles.Bits, middles.Listed]
    assert isinstance(middles.container(("é" * 9 + "a" * 900).encode())[1], middles.Runs)
    assert len(middles.Boundaries(wide)) == len(wide.decode())


def test_filled_middles(docs, nothing):
    def expected(key, text):
        text, digest = text or "", sha(f"1:{'' if key is None else key}")
        h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
        a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
        if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
            return key, len(text), "plain", None, None, sha(text), sha(text)
        parts = [f"<S>{text[b:]}", f"<P>{text[:a]}", f"<M>{text[a:b]}"]
        form = "spm" if h[3] % 100 < 20 else "psm"
        return key, len(text), form, a, b - a, sha("".join(parts if form == "spm" else [parts[1], parts[0], parts[2]])), sha(text)

    made = middles.fill_in_middle(docs)
    got = made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256),
                      F.sha2(middles.restored(), 256))
    assert Counter(map(tuple, got.collect())) == Counter(expected(r.doc_id, r.text) for r in docs.collect())
    assert not middles.fill_in_middle(nothing).count()
    assert {r.form for r in middles.fill_in_middle(docs, plain_percent=100).collect()} == {"plain"}


@pytest.mark.parametrize("cells", [4, 256])
def test_nearest_vectors(spark, cells):
    """With few cells the bounds are wide, so many exact vectors must be read."""
    rng = np.random.default_rng(2)
    vectors = [(i, rng.normal(size=8).tolist()) for i in range(400)]
    same = rng.normal(size=8).tolist()
    vectors += [(i, same) for i in range(400, 600)]
    vectors += [(i, [x + i * 1e-4 for x in same]) for i in range(600, 700)]
    others = [(700, None), (710, [float("nan")] * 8), (720, [1.0, None] + [0.0] * 6), (730, [float("inf")] * 8), (740, []),
              (750, [1.0, 2.0]), (760, [2.0, 2.0]), (None, [9.0] * 8)]
    table = spark.createDataFrame(vectors + others + vectors[:3], "vec_id long, embedding array<double>").withColumn("v", F.lit(1))
    held = [(i, np.floor(256 * np.array(v)).astype(int)) for i, v in vectors + others[5:]]
    expected = []
    for i, v in held:
        if i is not None and i % 10 == 0:
            scores = sorted((-int(v @ w), -1 if j is None else j) for j, w in held if j != i and len(w) == len(v))
            expected += [(i, n + 1, None if j < 0 else j, -s) for n, (s, j) in enumerate(scores[:5])]
    got = nearest.nearest_vectors(table.repartition(3), lambda key: key % 10 == 0, cells=cells)
    assert Counter(map(tuple, got.collect())) == Counter(expected)
    assert not nearest.nearest_vectors(table.limit(0), lambda key: key % 10 == 0).count()


def test_blocks_of_a_slice_keep_the_best_of_all():
    """What is kept for a query must not grow with the blocks that it is compared with."""
    rng = np.random.default_rng(3)
    values = rng.integers(-500, 500, (900, 8))
    rows = pd.DataFrame({"row": range(900), "v": list(values)})
    blocks = [b for at in range(0, 900, 100) for b in nearest.approximations(iter([rows[at:at + 100]]), 256)]
    asked = pd.concat(nearest.question_blocks(iter([rows[:20]]))).drop(columns="width")
    found = list(nearest.bounds(5)(b.merge(asked, how="cross") for b in blocks))
    assert len(found) == 1 and found[0].groupby("query").size().max() < 20
    for query, own in found[0].groupby("query"):
        assert set(np.argsort(-(values @ values[query]), kind="stable")[:5]) <= set(own["row"])


def aligned(a_ids, b_ids, a_bytes, b_bytes):
    """Groups of both tokenizers' ids between the byte offsets where both have an end."""
    a_ends, b_ends = (np.cumsum([len(x) for x in part]).tolist() for part in (a_bytes, b_bytes))
    both = sorted(set(a_ends) & set(b_ends))
    groups = [([], []) for _ in both]
    for side, ids, ends in ((0, a_ids, a_ends), (1, b_ids, b_ends)):
        for i, group in zip(ids, np.searchsorted(both, ends)):
            groups[group][side].append(i)
    return groups


@pytest.mark.parametrize("many", [links.MANY, 0])
def test_token_links(docs, nothing, monkeypatch, many):
    """Counting ids before pairing them must change nothing."""
    monkeypatch.setattr(links, "MANY", many)
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    letters = {c: i for i, c in byte_letters().items()}
    rows, found, documents = docs.collect(), [], Counter()
    for r in rows:
        text = r.text or ""
        a_ids, b_ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        a_bytes = [bytes(letters[c] for c in a.id_to_token(i)) for i in a_ids]
        b_bytes = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
                   for i in b_ids]
        same = text and b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode()
        groups = aligned(a_ids, b_ids, a_bytes, b_bytes) if same else []
        pairs = Counter()
        for x, y in groups:
            for i, n in Counter(x).items():
                pairs.update({(i, j): n * m for j, m in Counter(y).items()})
        documents.update(set(pairs))
        found.append((r.doc_id, len(a_ids) if same else 0, len(b_ids) if same else 0, groups, pairs))
    most = defaultdict(int)
    for (i, _), n in documents.items():
        most[i] = max(most[i], n)
    expected = Counter()
    for key, n_a, n_b, groups, pairs in found:
        written = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        best = sum(n for pair, n in pairs.items() if documents[pair] == most[pair[0]])
        total = sum(n * documents[pair] for pair, n in pairs.items())
        expected[key, n_a, n_b, len(groups), pairs.total(), best, total, sha(written) if groups else ""] += 1
    assert sum(not f[3] for f in found) >= 3
    assert Counter(map(tuple, links.token_links(docs, *files).collect())) == expected
    assert not links.token_links(nothing, *files).count()
