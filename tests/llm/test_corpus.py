"""Corpus operators against brute-force versions over small made-up texts."""

import hashlib
import math
import os
import random
import time
import zipfile
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from linescope.llm import (class_model, contamination, line_labels, main_text, near_copies, packing, passage_attention,
                           repeats, token_counts, web_archives)
from linescope.llm.frames import one_row_per_id
from linescope.llm.queries import one_in, tokenizer_file
from linescope.operators.components import components

SCHEMA = "doc_id long, text string, kept string, digest string, n long"


def words(rng, n, vocabulary=400):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: prose, copies, near copies, shared passages, odd rows."""
    rng = random.Random(5)
    plain = [" ".join(words(rng, rng.randrange(25, 90))) for _ in range(30)]
    shared = " ".join(words(rng, 70))
    near = plain[0].split()
    out = plain + [plain[1], plain[1], plain[2].upper(), " ".join(near[:-1] + ["other"])]
    out += [f"{plain[3]} {shared} {plain[4]}", f"é{shared}", f"{shared}\n{shared}", "ab" * 300, "word " * 80]
    return out + [None, "", " \t\n", "one", "two words", "x" * 5000, "ünï çödé ﬁ\x1c \xa0 it's <|endoftext|> end"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with columns whose names the operators use themselves, a repeated
    row and a null id."""
    rows = [(i, t, "k", "d", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[5], (None, texts[6], None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def rows(docs):
    return [(r.doc_id, r.text or "") for r in docs.collect()]


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def table(df, *columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


def test_quality_counts(docs, rows, nothing):
    def expected(text):
        w = text.encode().split()
        windows = Counter(tuple(w[i:i + 8]) for i in range(len(w) - 7))
        again = {j for i in range(len(w) - 7) if windows[tuple(w[i:i + 8])] > 1 for j in range(i, i + 8)}
        lines = [x for x in text.split("\n") if x.encode().split()]
        return (len(w), sum(len(x.decode()) for x in w), sum(text.count(c) for c in "#*$%&|<>"),
                len(lines) - len(set(lines)), len(again), len(w) < 20 or 100 * len(again) > 30 * len(w))

    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    got = line_labels.quality_report(docs, line_labels.LineField())
    assert table(got, *columns) == Counter((i, *expected(t)) for i, t in rows)
    assert not got.filter("base_failed AND kept").count()
    assert not line_labels.quality_report(nothing, line_labels.LineField()).count()
    assert line_labels.keep_good(docs, line_labels.LineField()).columns == docs.columns


def test_viterbi_finds_the_best_labels():
    rng = random.Random(1)
    for _ in range(60):
        field = line_labels.LineField(tuple(rng.uniform(-2, 2) for _ in range(len(line_labels.TRAITS) + 1)),
                                      ((rng.uniform(-1, 1), rng.uniform(-1, 1)), (rng.uniform(-1, 1), rng.uniform(-1, 1))))
        masks = [rng.randrange(1 << len(line_labels.TRAITS)) for _ in range(rng.randrange(1, 7))]
        scores = field.scores(masks)

        def value(labels):
            return (sum(s for s, on in zip(scores, labels) if on)
                    + sum(field.move[a][b] for a, b in zip(labels, labels[1:])))

        best = max(value([n >> i & 1 for i in range(len(masks))]) for n in range(1 << len(masks)))
        assert value(field.decode(masks)) == pytest.approx(best)


def test_line_field_learns_boilerplate(spark):
    rng = random.Random(2)
    good = [". ".join(" ".join(words(rng, 20)) for _ in range(3)) + ".\n" + " ".join(words(rng, 20)) + "." for _ in range(60)]
    bad = ["\n".join(" | ".join(words(rng, 12)) for _ in range(4)) for _ in range(60)]
    made = [(i, t, int(i < 60)) for i, t in enumerate(good + bad)]
    docs = spark.createDataFrame([r[:2] for r in made], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in made] + [(None, 1), (3, None)], "doc_id long, quality int")
    field = line_labels.learn_field(docs, labels)
    kept = {r.doc_id for r in line_labels.quality_report(docs, field).filter("kept").collect()}
    assert kept == set(range(60))
    assert line_labels.learn_field(docs, labels.limit(0)) == line_labels.LineField()


def test_packing(docs, rows, nothing):
    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    got = packing.pack_documents(docs, path, capacity=50, with_ids=True).collect()
    expected = Counter()
    for i, text in rows:
        ids = library.encode(text, add_special_tokens=False).ids + [0]
        for piece, at in enumerate(range(0, len(ids), 50)):
            part = ids[at:at + 50]
            expected[i, piece, at, len(part), zlib.crc32(np.array(part, "<u4").tobytes()), tuple(part)] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32, tuple(r.ids)) for r in got) == expected
    held = {}
    for r in got:
        held.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in held.values():
        parts.sort()
        assert [a for a, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= 50
    assert not packing.pack_documents(nothing, path).count()


def test_local_search_keeps_items_and_empties_bins():
    rng = random.Random(3)
    for _ in range(20):
        lengths = [rng.randrange(1, 100) for _ in range(rng.randrange(0, 120))]
        # A poor start: every item alone.
        bins = packing.local_search([[i] for i in range(len(lengths))], lengths, 100, rounds=50)
        assert sorted(i for b in bins for i in b) == list(range(len(lengths)))
        assert all(sum(lengths[i] for i in b) <= 100 for b in bins)
        fitted = packing.local_search(packing.best_fit(lengths, 100), lengths, 100)
        assert len(fitted) <= len(packing.best_fit(lengths, 100))
        assert len(bins) <= 1.3 * max(1, -(-sum(lengths) // 100)) + 2


def brute_components(values, near):
    root = {v: v for v in values}

    def top(v):
        while root[v] != v:
            v = root[v]
        return v

    for a, b in combinations(sorted(values), 2):
        if near(a, b):
            x, y = sorted((top(a), top(b)))
            root[y] = x
    return {v: top(v) for v in values}


def test_components(spark):
    rng = random.Random(4)
    links = {(rng.randrange(300), rng.randrange(300)) for _ in range(170)} | {(400 + i, 401 + i) for i in range(40)}
    both = {frozenset(x) for x in links}
    nodes = {v for a, b in links if a != b for v in (a, b)}
    got = dict(map(tuple, components(spark.createDataFrame(list(links), "a long, b long")).collect()))
    assert got == brute_components(nodes, lambda a, b: frozenset((a, b)) in both)


@pytest.mark.parametrize("long_list", [64, 1])
@pytest.mark.parametrize("distance", [0, 1, 2])
def test_links_join_all_close_fingerprints(spark, distance, long_list):
    rng = random.Random(6)
    values = {rng.getrandbits(64) - (1 << 63) for _ in range(40)}
    for v in list(values)[:25]:
        for _ in range(3):
            for _ in range(rng.randrange(1, 4)):
                bit = 1 << rng.randrange(64)
                v = ((v & (1 << 64) - 1) ^ bit)
                v -= (v >> 63) << 64
            values.add(v)
    found = near_copies.links(spark.createDataFrame([(v,) for v in values], "print long"), distance, long_list)
    got = dict(map(tuple, components(found).collect()))
    expected = brute_components(values, lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= distance)
    assert {v: got.get(v, v) for v in values} == expected


def test_near_copies(docs, rows, nothing):
    def fingerprint(text):
        w = text.encode().lower().split()
        s = [b" ".join(w[i:i + 3]) for i in range(max(1, len(w) - 2))] if w else []
        h = [xxhash.xxh64_intdigest(x, 42) for x in s]
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))

    prints = [(i, fingerprint(t)) for i, t in rows]
    top = brute_components({p for _, p in prints}, lambda a, b: (a ^ b).bit_count() <= 2)
    least = {}
    for i, p in prints:
        if i is not None:
            least[top[p]] = min(i, least.get(top[p], i))
    expected = Counter((i, f"{p:016x}", least.get(top[p])) for i, p in prints)
    assert table(near_copies.near_copy_groups(docs), "doc_id", "fingerprint", "component_id") == expected
    left = near_copies.drop_near_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(set(least.values()))
    assert not near_copies.near_copy_groups(nothing).count()


def test_ids_do_not_decide_which_texts_are_copies(spark):
    # Made-up texts, of which only the first is repeated.
    rng = random.Random(12)
    a, b, c, d = (" ".join(words(rng, 40, 10 ** 6)) for _ in range(4))
    given = [(None, a), (None, a), (None, b), (7, c), (7, d), (8, c)]
    left = near_copies.drop_near_copies(spark.createDataFrame(given, "doc_id long, text string"))
    assert Counter(map(tuple, left.collect())) == Counter([(None, a), (None, b), (7, c), (7, d)])


def test_one_row_per_id(docs):
    assert Counter(r.doc_id for r in one_row_per_id(docs).collect()) == Counter({r.doc_id for r in docs.collect()})


@pytest.mark.parametrize("crowded", [10_000, 1])
def test_repeated_strings(docs, rows, nothing, crowded):
    data = [t.encode() for _, t in rows]
    counts = Counter(t[i:i + 200] for t in data for i in range(len(t) - 199))

    def expected(text):
        gone = {j for i in range(len(text) - 199) if counts[text[i:i + 200]] > 1 for j in range(i, i + 200)}
        left = bytes(b for i, b in enumerate(text) if i not in gone)
        return len(text), len(gone), len([i for i in gone if i - 1 not in gone]), hashlib.sha256(left).hexdigest()

    got = repeats.removal_report(docs, crowded=crowded, task_segments=7)
    assert table(got, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256") == Counter(
        (i, *expected(t)) for (i, _), t in zip(rows, data))
    assert not repeats.removal_report(nothing).count()


def test_texts_without_repeats_keep_their_columns(docs):
    left = repeats.remove_repeats(docs)
    assert left.columns == docs.columns
    got = {r.doc_id: r.text for r in left.collect()}
    assert got[7] == docs.filter("doc_id = 7").first().text and 30 not in got and None not in got


def test_maximal_repeats_have_all_occurrences():
    rng = random.Random(8)
    common = bytes(rng.randrange(97, 123) for _ in range(90))
    texts = [b"1" + common + b"2", b"3" + common + b"4", b"5" + common[:70] + b"6"]
    found, parents = {}, {}
    for group, parent, text, start, size in repeats.maximal_repeats(texts, [1, 1, 1], 64):
        parents[group] = parent
        while group is not None:  # a place belongs to its group and to all groups above
            found.setdefault(group, set()).add((text, start))
            group = parents.get(group, parent if group != parent else None)
    long, = [g for g, p in parents.items() if p is not None]
    assert found == {long: {(0, 1), (1, 1)}, parents[long]: {(0, 1), (1, 1), (2, 1)}}


def test_benchmark_passages(spark, docs, texts, nothing):
    rng = random.Random(9)
    item = words(rng, 40, 10 ** 6)
    changed = item[:20] + ["changed"] + item[21:]
    far = [w if i % 5 else "changed" for i, w in enumerate(item)]
    made = [(100, " ".join(words(rng, 30) + item + words(rng, 30))), (101, " ".join(words(rng, 9) + [w.upper() + "," for w in item])),
            (102, " ".join(changed)), (103, " ".join(far)), (104, "a tiny item here")]
    more = docs.select("doc_id", "text").unionByName(spark.createDataFrame(made, "doc_id long, text string"))
    items = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, " "), (4, "tiny item")], "item_id long, text string")
    got = contamination.find_passages(more, items)
    assert sorted(map(tuple, got.select("doc_id", "item_id", "first_word").collect())) == [
        (100, 1, 30), (101, 1, 9), (104, 4, 1)]
    # One changed word of 40 touches 5 of 36 shingles: 31 shared of 41.
    near = contamination.find_passages(more, items, similarity=0.75).filter("doc_id = 102").first()
    assert near.similarity == pytest.approx(31 / 41)
    blocks = contamination.find_passages(more, items, block_bytes=1)
    assert table(blocks, "doc_id", "item_id") == table(got, "doc_id", "item_id")
    clean = contamination.drop_contaminated(more, items)
    assert {100, 101, 104}.isdisjoint(r.doc_id for r in clean.collect()) and clean.count() == more.count() - 3
    # The first 50 words of an item of 59: 46 of its 55 shingles.
    long = words(rng, 59, 10 ** 6)
    cut = spark.createDataFrame([(1, " ".join(long[:50])), (2, " ".join(long[:40])), (3, "")], "doc_id long, text string")
    whole = spark.createDataFrame([(5, " ".join(long))], "item_id long, text string")
    assert list(map(tuple, contamination.find_passages(cut, whole).collect())) == [(1, 5, 0, 50, pytest.approx(46 / 55))]
    assert not contamination.find_passages(nothing, items).count()
    assert contamination.drop_contaminated(docs, items.limit(0)).count() == docs.count()


def test_token_counts_and_cache(spark, docs, rows, nothing, tmp_path):
    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    expected = Counter()
    for i, t in rows:
        n = len(library.encode(t, add_special_tokens=False).ids)
        expected[i, len(t.encode()), n, n > 100] += 1
    cache = str(tmp_path / "cache")
    for _ in range(2):
        got = token_counts.token_counts(docs, path, limit=100, cache=cache)
        assert table(got, "doc_id", "n_bytes", "n_tokens", "over_limit") == expected
    version, = os.listdir(cache)
    held = spark.read.parquet(f"{cache}/{version}")
    assert held.count() == len({t for _, t in rows})  # the second run added none
    assert not token_counts.token_counts(nothing, path).count()


PAGE = """<!doctype html><html><head><title>Site</title><style>p{}</style></head><body class="ad-free">
<header>Site name</header><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies, sorry.</div>
<%s><h1>A title</h1><p>First&nbsp;paragraph, with a <b>bold</b>   word &amp; some length to it.<p>Second one,
quite long as well, and with marks.<script>var p = "</p>"</script></p><p>Short</p></%s>
<section id="comments"><p>I like this, really, a lot. Thank you, and so on and so forth.</p></section>
<form><label>Name</label></form><footer>Imprint. All rights reserved.</footer></body></html>"""


@pytest.mark.parametrize("element", ["article", "div", "main"])
def test_main_text(element):
    assert main_text.main_text(PAGE % (element, element)) == (
        "A title First paragraph, with a bold word & some length to it. "
        "Second one, quite long as well, and with marks. Short")


LINE = "<p>Number %d of the long paragraphs, with commas, and with much to say.</p>"


def test_articles_in_several_elements():
    first, second = "".join(LINE % i for i in range(6)), "".join(LINE % i for i in range(6, 10))
    page = f"<body><h1>Title</h1><section>{first}</section><h2>Between</h2><div>{second}</div><ul><li>Home</li></ul></body>"
    text = main_text.main_text(page)
    assert [text.count(f"Number {i} ") for i in range(10)] == [1] * 10
    assert text.startswith("Title Number 0") and "say. Between Number 6" in text and "Home" not in text


@pytest.mark.parametrize("wrapper", ['<div class="layout has-sidebar"><article>%s</article>%s</div>',
                                     '<div class="post no-comments">%s%s</div>',
                                     '<main><div class="post no-comments"><article>%s</article></div>%s</main>'])
def test_wrappers_named_after_what_is_beside_the_article(wrapper):
    beside = '<div class="sidebar"><p>Other news, and more.</p></div>'
    text = main_text.main_text("<body>" + wrapper % (LINE % 1 + LINE % 2, beside) + "</body>")
    assert text == "Number 1 of the long paragraphs, with commas, and with much to say. " \
                   "Number 2 of the long paragraphs, with commas, and with much to say."


def test_misshapen_tags_lose_no_paragraph():
    """Made-up pages: a lone quote in an attribute, options without end tags, links beside a short article."""
    text = main_text.main_text(f"<body><p title=don't>{LINE[3:] % 1}{LINE % 2}<p title=it's>{LINE[3:] % 3}</body>")
    assert [text.count(f"Number {i} ") for i in (1, 2, 3)] == [1] * 3
    page = "<body><datalist><option value=a><option value=b></datalist><select><option>No</select>%s</body>" % (LINE % 1 + LINE % 2)
    text = main_text.main_text(page)
    assert text.count("Number") == 2 and "No " not in text.replace("Number", "")
    links = "".join(f"<li><a href=/{i}>A headline, long enough to look like text, no. {i}.</a></li>" for i in range(60))
    text = main_text.main_text(f"<body><article><h1>Title</h1><p>A short article, of one paragraph.</p></article><ul>{links}</ul></body>")
    assert text == "Title A short article, of one paragraph."


@pytest.mark.parametrize("part", ['<a title="x>', "<a b='\">", '<a<b ', '<a b=">"', "<!a ", "<button>x", "<p title=don't>x", '="<a'])
def test_misshapen_pages_take_time_in_proportion(part):
    start = time.process_time()
    main_text.main_text("<p>Text." + part * (1_000_000 // len(part)))
    assert time.process_time() - start < 8


def test_odd_pages(spark):
    pages = ["", None, "no tags, only text.", "<p", "<!-- open", "<script>x", "</p></p>", "<p>a<p>b", "<b><i>" * 2000 + "deep"]
    df = spark.createDataFrame([(i, None, p, "x") for i, p in enumerate(pages)], "page_id long, url string, html string, text string")
    got = {r.page_id: (r.text, r.n_chars) for r in main_text.extract(df).collect()}
    assert got[0] == got[1] == got[4] == got[5] == got[6] == ("", 0)
    assert got[2][0] == "no tags, only text." and got[8] == ("deep", 4)


def test_archive_round_trip(spark, tmp_path):
    large = "<p>" + "é" * 600
    pages = [(1, "http://a", large), (2, None, large), (5, "http://b c\r\nX: y", large), (5, "http://b", large), (3, "u", "small"),
             (4, "u", "small"), (6, "", None), (None, "n", "x" * 2000), (7, "u", "y" * 1000)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = f"file://{tmp_path}/archives"
    packages = web_archives.write_archives(df, folder, package_bytes=700)
    got = web_archives.read_archives(packages).collect()
    expected = Counter()
    for i, _, p in pages:
        data = (p or "").encode()
        revisit = len(data) >= 1000 and p == large and i != 5
        expected[i, len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response", 5 if revisit else None] += 1
    assert Counter((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got) == expected
    assert {bytes(r.payload).decode() for r in got if r.payload is not None} == {p or "" for _, _, p in pages}
    first = packages.first().package.removeprefix("file://")
    with zipfile.ZipFile(first) as package:
        assert package.testzip() is None and package.namelist() == [web_archives.DATA, web_archives.INDEX]
    assert not web_archives.archive_round_trip(df.limit(0)).count()


def test_attention_gradient_learns_a_rare_passage():
    # Made up: a bag is bad if one of its passages is full of symbols.
    rng = np.random.default_rng(1)
    bags, labels = [], []
    for i in range(400):
        bag = rng.random((rng.integers(1, 9), passage_attention.TRAITS)).astype(np.float32) * 0.3
        if i % 2:
            bag[rng.integers(len(bag)), 0] = 2
        bags.append(bag)
        labels.append(1.0 - i % 2)
    model = passage_attention.fit_model(bags[:300], np.array(labels[:300]))
    right = (model.probability(bags[300:]) > 0.5) == (np.array(labels[300:]) > 0.5)
    assert right.mean() > 0.95


def test_learning_reads_all_passages_of_a_long_text(spark, monkeypatch):
    monkeypatch.setattr(passage_attention, "fit_model", lambda bags, labels: [len(b) for b in bags])
    long = spark.createDataFrame([(1, "word " * 64 * 300)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    assert passage_attention.learn(long, labels, lambda key: F.lit(False)) == [300]


def test_quality_scores(spark, docs, nothing):
    held_out = one_in(5, 0)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(20)], "doc_id long, quality int")
    model = passage_attention.learn(docs, labels, held_out)
    got = passage_attention.score(docs, model, held_out).collect()
    assert len(got) == docs.count()
    for r in got:
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3)
        assert r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 5 == 0)
    unknown = passage_attention.learn(docs, labels.limit(0), held_out)
    assert {r.score for r in passage_attention.score(docs, unknown, held_out).collect()} == {0.5}
    assert not passage_attention.score(nothing, model, held_out).count()


def test_exchange_separates_alternating_words():
    rng = random.Random(10)
    pairs = np.zeros((20, 20))
    last = 0
    for _ in range(5000):
        now = rng.randrange(10) + (10 if last < 10 else 0)
        pairs[last, now] += 1
        last = now
    member = class_model.exchange(pairs, 2)
    assert len(set(member[:10])) == len(set(member[10:])) == 1 and member[0] != member[10]


def test_every_word_moves_to_the_class_of_its_neighbours(spark):
    """Made-up texts alternate between two kinds of common words. Rare words must join the
    kind in whose place they stand, as trying both classes by brute force shows."""
    rng = random.Random(4)
    kinds = [[f"a{i}" for i in range(4)], [f"b{i}" for i in range(4)]]
    texts = []
    for n in range(200):
        words = [rng.choice(kinds[i % 2]) for i in range(20)]
        words[2 * (n % 5) + 1 + n % 2] = f"rare{n}"
        texts.append((" ".join(words).encode(),))
    model, table = class_model.learn(spark.createDataFrame(texts, "text binary"), common=9, classes=3, looked_up=20)
    held = {bytes(r.word).decode(): r.held for r in table.collect()}
    assert len(held) == 9 + 200 and model.distinct == 209

    def likelihood(classes):
        pairs = Counter((classes[a], classes[b]) for t, in texts for a, b in zip(["", *t.decode().split()], [*t.decode().split(), ""]))
        left, right = Counter(), Counter()
        for (a, b), n in pairs.items():
            left[a] += n
            right[b] += n
        return sum(n * math.log(n) for n in pairs.values()) - sum(n * math.log(n) for part in (left, right) for n in part.values())

    for word in [f"rare{n}" for n in range(0, 200, 17)]:
        best = max(range(3), key=lambda c: likelihood({**held, word: c}))
        assert held[word] == best == held["b0" if int(word[4:]) % 2 == 0 else "a0"]


def test_class_model(docs, rows, nothing):
    held_out, sizes = one_in(7, 2), dict(common=20, classes=4, looked_up=50)

    def tokens(text):
        return text.encode().lower().split() + [b""]

    training = [tokens(t) for i, t in rows if i is None or zlib.crc32(str(i).encode()) % 7 != 2]
    known = Counter(w for t in training for w in t)
    total, distinct = known.total(), len(known)
    train = docs.filter(~held_out(F.col("doc_id"))).select(F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    model, table = class_model.learn(train, **sizes)
    held = {bytes(r.word): (r.n, r.held) for r in table.collect()}
    assert {w: n for w, (n, _) in held.items()} == known
    # A plain version of the model from the learned classes.
    end, usual = held[b""][1], int(model.once.argmax())
    pairs = np.zeros((4, 4))
    for t in training:
        for a, b in zip([b"", *t], t):
            pairs[held[a][1], held[b][1]] += 1
    overall = (pairs.sum(0) + 1) / (pairs.sum() + 4)
    follow = (pairs + 4 * overall) / (pairs.sum(1, keepdims=True) + 4)
    assert follow.sum(1) == pytest.approx(np.ones(4))
    size = np.bincount([c for _, c in held.values()], [n for n, _ in held.values()], 4)
    once = np.bincount([c for n, c in held.values() if n == 1], minlength=4)
    unseen = (once + 1) / (size + 2)
    expected = {}
    for i, text in rows:
        state, value = end, 0.0
        for w in tokens(text):
            n, c = held.get(w, (0, usual))
            value += math.log10(follow[state, c] * (1 - unseen[c]) * n / size[c] if n else follow[state] @ unseen)
            state = c
        base = sum(math.log10((known[w] + 1) / (total + distinct + 1)) for w in tokens(text))
        expected[i] = (len(tokens(text)), sum(known[w] > 0 for w in tokens(text)), total, pytest.approx(base), pytest.approx(value))
    got = class_model.score_texts(docs, held_out, **sizes).collect()
    assert len(got) == len(rows)
    assert all((r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) == expected[r.doc_id] for r in got)
    assert class_model.score_texts(docs, lambda key: F.lit(True), **sizes).count() == docs.count()
    assert not class_model.score_texts(nothing, held_out, **sizes).count()
