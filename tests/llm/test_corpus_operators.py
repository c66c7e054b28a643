"""Operators over whole tables against brute force, on small made-up rows."""

import random
from itertools import combinations

import numpy as np
import pytest

import corpus_pipeline
from reelflow.llm import line_dedup, ngram_join, source_mixing, topk_search, vector_dedup, warc_archive
from reelflow.llm.components import connected_components

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def _groups(items, pairs):
    """Smallest member of each item's component."""
    label = {i: i for i in items}
    for _ in items:
        for a, b in pairs:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_components_of_a_long_path_and_a_star(spark):
    path = list(range(40))
    random.Random(3).shuffle(path)
    pairs = list(zip(path, path[1:])) + [(100, k) for k in range(101, 130)] + [(7, 7)]
    df = spark.createDataFrame(pairs, "left long, right long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == {**dict.fromkeys(range(40), 0), **dict.fromkeys(range(100, 130), 100)}
    assert connected_components(df.limit(0)).count() == 0


def _vectors(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(12, 8))
    near = base[:6].repeat(4, axis=0) + rng.normal(size=(24, 8)) * 0.04
    rows = [(i, v.astype(np.float32).tolist(), i % 2) for i, v in enumerate([*base, *near, base[0], base[0]])]
    rows += [(90, None, 1), (91, [0.0] * 8, 1), (92, [float("nan")] * 8, 1), (93, [None, 1.0], 1), (94, rows[0][1], None), (None, rows[0][1], 0)]
    return rows, spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")


def test_near_vectors_equal_brute_force(spark):
    rows, df = _vectors(spark)
    usable = {i: (np.array(v, float), label) for i, v, label in rows[:38]}
    near = lambda a, b: a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.98
    pairs = [(i, j) for i, j in combinations(usable, 2) if usable[i][1] == usable[j][1] and near(usable[i][0], usable[j][0])]
    groups = _groups(usable, pairs)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_dedup.near_vectors(df).collect()}
    assert len(pairs) > 20 and len(got) == len(rows)
    for i in [r[0] for r in rows[:-1]]:
        group = groups.get(i, i)
        assert got[i] == (sum(i in p for p in pairs), group, group == i)
    assert vector_dedup.near_vectors(df.limit(0)).count() == 0


@pytest.mark.parametrize(("row_block", "query_block"), [(8192, 256), (6, 4), (1, 100)])
def test_top_k_equals_brute_force(spark, monkeypatch, row_block, query_block):
    monkeypatch.setattr(topk_search, "ROW_BLOCK", row_block)
    monkeypatch.setattr(topk_search, "QUERY_BLOCK", query_block)
    rows, df = _vectors(spark)
    values = {i: np.floor(1024 * np.array(v, float)).astype(int) for i, v, _ in [*rows[:38], rows[39], rows[42]]}
    expected = set()
    for q in values:
        best = sorted((-int(values[q] @ values[i]), i) for i in values if i != q)[:3]
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert {tuple(r) for r in topk_search.top_k(df, df, k=3).collect()} == expected
    assert topk_search.top_k(df.limit(0), df.limit(0)).count() == 0


def _document(rng, words):
    return " ".join(f"w{rng.randrange(500)}" for _ in range(words))


def test_top_k_takes_large_components(spark):
    rows = [(1, [1.0, 0.0]), (2, [2.0**40, 1.0]), (3, [2.0**18, 5.0]), (4, [0.5, 0.5])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = topk_search.top_k(df, df.where("vec_id = 1"), k=2).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == [(2, 2**60), (3, 2**38)]


def test_top_k_of_unequal_lengths(spark):
    df = spark.createDataFrame([(1, [1.0]), (2, [1.0, 2.0]), (3, []), (4, [3.0, 1.0, 5.0])], "vec_id long, embedding array<double>")
    got = {(r.query_id, r.rank): (r.vec_id, r.score >> 20) for r in topk_search.top_k(df, df).collect()}
    assert got[1, 1] == (4, 3) and got[1, 2] == (2, 1) and got[1, 3] == (3, 0)
    assert got[2, 1] == (4, 5) and got[4, 1] == (2, 5) and len(got) == 12


def test_near_texts_equal_brute_force(spark):
    rng = random.Random(6)
    texts = {}
    for k in range(12):
        words = _document(rng, 80).split()
        for copy in range(4):
            changed = words[:]
            for _ in range(copy):
                changed[rng.randrange(80)] = "new"
            texts[4 * k + copy] = " ".join(changed)
    texts |= {100: "", 101: None, 102: "two words", 103: "Two, words!", 104: "!?"}
    sets = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if (w := (t or "").lower().replace(",", "").strip("!?").split()) else set() for i, t in texts.items()}
    pairs = [(a, b) for a, b in combinations(texts, 2) if sets[a] & sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    groups = _groups(texts, pairs)
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: (r.class_id, r.n_links, r.kept) for r in ngram_join.near_duplicate_texts(df).collect()}
    assert got == {i: (groups[i], sum(i in p for p in pairs), groups[i] == i) for i in texts}


def test_repeated_lines_go(spark):
    long = " ".join(f"word{k}" for k in range(60))
    rows = [
        (1, f"First line.\n{long}\n\nOnly here"),
        (2, f"first  LINE\n{long.replace('word30', 'other')}\n\nOnly there"),
        (3, "First line."),
        (4, None),
        (5, ""),
    ]
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, places string")
    got = {r.doc_id: (r.text, r.lines_removed) for r in line_dedup.drop_repeated_lines(df).collect()}
    assert got[1] == (rows[0][1], 0)
    assert got[2][0].endswith("\nOnly there") and "first" not in got[2][0]
    assert got[3] == ("", 1) and got[4] == (None, 0) and got[5] == ("", 0)


def test_lines_with_a_fifth_of_their_words_changed_go(spark):
    rng = random.Random(12)
    texts = []
    for k in range(200):
        words = [f"w{rng.randrange(10**6)}" for _ in range(rng.choice([5, 6, 10, 20, 60]))]
        changed = list(words)
        for place in rng.sample(range(len(words)), len(words) // 5):
            changed[place] = "other"
        texts += [" ".join(words), " ".join(changed)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    removed = {r.doc_id for r in line_dedup.drop_repeated_lines(df).where("lines_removed = 1").collect()}
    assert removed <= set(range(1, 400, 2)) and len(removed) >= 196


@pytest.mark.parametrize("block", [8, 1024])
def test_rows_of_few_words_meet_all_others(spark, monkeypatch, block):
    monkeypatch.setattr(line_dedup, "RUN_BLOCK", block)
    rng = random.Random(13)
    # Made-up table rows, mostly zeros, so that unlike ones have much in common.
    rows = list(dict.fromkeys(tuple(rng.choices("0123", [6, 2, 2, 2], k=20)) for _ in range(150)))
    rows += [(*row[:7], "4", *row[8:]) for row in rows[::5]]
    df = spark.createDataFrame([(k, " ".join(row)) for k, row in enumerate(rows)], "doc_id long, text string")
    pairs = [(a, b) for a, b in combinations(range(len(rows)), 2) if line_dedup.edit_similarity(list(rows[a]), list(rows[b])) >= 0.8]
    groups = _groups(range(len(rows)), pairs)
    removed = {r.doc_id for r in line_dedup.drop_repeated_lines(df).where("lines_removed = 1").collect()}
    assert removed == {k for k in groups if groups[k] != k} and len(removed) >= 30


@pytest.mark.parametrize("few", [0, 100])
def test_alike_lines_give_no_more_links_than_connect_them(monkeypatch, few):
    monkeypatch.setattr(line_dedup, "FEW_TEXTS", few)
    rng = random.Random(14)
    # Made-up lines around a common passage: some are copies with changes, others only quote it.
    passage = [f"p{k}" for k in range(30)]
    texts = [[*passage, *rng.choices("abcdefgh", k=rng.randrange(30))] for _ in range(60)] + [[]]
    pairs = [(a, b) for a, b in combinations(range(len(texts)), 2) if line_dedup.edit_similarity(texts[a], texts[b]) >= 0.8]
    groups = _groups(range(len(texts)), pairs)
    links = list(line_dedup.connecting_links([" ".join(t) for t in texts], list(range(len(texts))), 0.8))
    assert _groups(range(len(texts)), links) == groups
    assert len(links) == len(texts) - len(set(groups.values())) < len(pairs)


@pytest.mark.parametrize("large_group", [4, 1 << 12])
def test_close_hashes_equal_brute_force(monkeypatch, large_group):
    monkeypatch.setattr(line_dedup, "LARGE_GROUP", large_group)
    rng = random.Random(9)
    hashes = [rng.getrandbits(64) for _ in range(20)]
    for flips in (1, 2, 3, 4):
        hashes += [h ^ sum(1 << b for b in rng.sample(range(64), flips)) for h in hashes[:20]]
    hashes += hashes[:3]
    groups = sorted(rng.randrange(3) for _ in hashes)
    expected = {
        frozenset((a, b))
        for (a, g), (b, h) in combinations(zip(hashes, groups), 2)
        if g == h and 0 < (a ^ b).bit_count() <= line_dedup.DISTANCE
    }
    got = line_dedup.close_pairs(np.array(hashes, np.uint64), np.array(groups))
    assert {frozenset(map(int, p)) for left, right in got for p in zip(left, right)} == expected and len(expected) > 20


def test_close_hashes_meet_whatever_bits_differ(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "HASHES_AT_ONCE", 50)
    rng = random.Random(10)
    signed = lambda h: h - (1 << 64) if h >> 63 else h
    rows = []
    for k in range(0, 400, 2):
        h = rng.getrandbits(64)
        rows += [(k, signed(h)), (k + 1, signed(h ^ sum(1 << b for b in rng.sample(range(64), 3))))]
    lines = spark.createDataFrame(rows, "line long, simhash long")
    assert {tuple(sorted(p)) for p in line_dedup._pairs(lines).collect()} == {(k, k + 1) for k in range(0, 400, 2)}
    assert line_dedup._pairs(lines.limit(0)).count() == 0


@pytest.mark.parametrize(("left", "right", "expected"), [("a b c d", "a x c d", 0.75), ("a b", "b a", 0.0), ("a b c", "b c", 2 / 3), ("", "", 1.0), ("a x b y c", "a b c", 0.6)])
def test_edit_similarity(left, right, expected):
    assert line_dedup.edit_similarity(left.split(), right.split()) == pytest.approx(expected)


@pytest.mark.parametrize("few", [0, 2, 32])
def test_quick_comparison_equals_edit_similarity(monkeypatch, few):
    monkeypatch.setattr(line_dedup, "FEW_EDITS", few)
    rng = random.Random(11)
    for _ in range(3000):
        left = rng.choices("abcd", k=rng.randrange(12))
        right = [w for w in left if rng.random() < 0.9]
        for _ in range(rng.randrange(4)):
            right.insert(rng.randrange(len(right) + 1), rng.choice("abcd"))
        for similarity in (0.5, 0.8, 1.0):
            assert line_dedup.alike(left, right, similarity) == (line_dedup.edit_similarity(left, right) >= similarity)


def test_mixture_follows_the_rates(spark):
    rows = [(i, "x" * 10, "big" if i % 10 else "small", i) for i in range(4000)] + [(9000, None, None, 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, _rate long")
    mixed = source_mixing.mix_sources(df, {"small": 3, "big": 1}, total=80_000)
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    # 6,000 and 2,000 copies are expected; five standard deviations are allowed.
    assert abs(counts["small"] - 6000) < 390 and abs(counts["big"] - 2000) < 230 and None not in counts
    assert sorted(map(tuple, mixed.collect())) == sorted(map(tuple, source_mixing.mix_sources(df, {"small": 3, "big": 1}, total=80_000).collect()))
    assert mixed.columns == [*df.columns, "copy"]
    assert source_mixing.mix_sources(df.limit(0)).count() == 0


def test_archives_give_pages_back(spark, scratch_dir):
    large = "<p>é</p>" * 200
    rows = [(1, "http://a/ b\r\n", large), (2, None, large), (5, "http://c", large), (3, "u", "small"), (4, "u", "small"), (6, "u", None), (None, "u", large)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    index = warc_archive.write_archives(pages, scratch_dir, archive_bytes=500)
    records = {r.page_id: r for r in warc_archive.read_records(index, scratch_dir).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in records.items()} == {
        1: ("revisit", 5), 2: ("revisit", 5), 5: ("response", None), 3: ("response", None),
        4: ("response", None), 6: ("response", None), None: ("revisit", 5),
    }
    assert bytes(records[5].payload).decode() == large and records[1].payload_bytes == len(large.encode())
    chosen = warc_archive.read_records(index.where("url = 'u' and page_id = 4"), scratch_dir).collect()
    assert [bytes(r.payload) for r in chosen] == [b"small"]


def test_neighbouring_records_share_a_read():
    places = [("a", 0, 10), ("a", 12, 5), ("a", 900, 5), ("b", 0, 4)]
    reads = list(warc_archive.coalesce_reads(places, gap=10, most=100))
    assert [(f, a, b, len(m)) for f, a, b, m in reads] == [("a", 0, 17, 2), ("a", 900, 905, 1), ("b", 0, 4, 1)]


def test_pipeline_stages_keep_the_columns(spark):
    rng = random.Random(8)
    rows = [(i, _document(rng, 40), "en", f"s{i % 3}", 0) for i in range(30)] + [(50, None, None, None, None), (51, "?!", "en", "s1", 2)]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    columns = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, ""), name)
        if name != "tokens":
            assert docs.dtypes == columns
        if name == "near_duplicates":
            assert {r.doc_id for r in docs.collect()} == set(range(30))
    assert docs.where("not decodes").count() == 0 and docs.count() > 0


@pytest.mark.parametrize(("given", "wanted"), [("s3a://bucket/a", "s3://bucket/a"), ("/data/a", "/data/a"), ("hdfs://host/a", "hdfs://host/a")])
def test_archives_lie_where_spark_writes(given, wanted):
    assert warc_archive.archive_uri(given) == wanted
