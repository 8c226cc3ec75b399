"""The training-data operators against brute force on small made-up rows."""

import collections
import hashlib
import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quizlake.llm import (byte_bpe, components, cover_tree, jaccard_join, line_dedup, main_text, packing,
                          phrase_fingerprint, preferences, quality, suffix_dedup, vocabulary)

RANKS = "byte_bpe_50k.tiktoken"
SCHEMA = "doc_id long, text string, kept string"  # "kept" clashes with a field of the results


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 7))) for _ in range(n)]


def corpus() -> list[tuple]:
    """Made-up texts: copies, near copies, a shared passage, a long text, nulls and blanks."""
    rows = [(i, " ".join(words(i, 60 + 5 * i))) for i in range(12)]
    passage = " ".join(words(99, 70))
    rows += [(20 + i, f"{' '.join(words(50 + i, 30))}\n{passage}\n{' '.join(words(70 + i, 30))}") for i in range(6)]
    near = words(7, 95)
    rows += [(30 + i, " ".join(near[:10 * i] + ["x"] + near[10 * i + 1:])) for i in range(6)]
    rows += [(40, rows[3][1]), (41, rows[3][1]), (42, None), (43, ""), (44, " \n "), (45, "one"), (46, "ONE"), (47, "ab " * 300), (48, " ".join(words(5, 9000)))]
    return [(*row, "x") for row in rows]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_strings(docs, nothing):
    window, texts = 200, {row[0]: (row[1] or "").encode() for row in corpus()}
    seen = collections.Counter(t[i:i + window] for t in texts.values() for i in range(len(t) - window + 1))
    got = suffix_dedup.drop_repeats(docs).collect()
    assert len(got) == len(texts)
    for row in got:
        text, gone = texts[row.doc_id], np.zeros(len(texts[row.doc_id]), bool)
        for i in range(len(text) - window + 1):
            if seen[text[i:i + window]] > 1:
                gone[i:i + window] = True
        assert row.repeats.kept == bytes(b for b, g in zip(text, gone) if not g)
        assert (row.repeats.n_bytes, row.repeats.n_removed) == (len(text), gone.sum())
        assert row.repeats.n_spans == len("".join("x" if g else " " for g in gone).split())
    assert suffix_dedup.drop_repeats(nothing).count() == 0


def test_merging_windows_takes_little_memory():
    data = np.random.default_rng(7).integers(97, 123, suffix_dedup._TOGETHER, np.uint8).tobytes()
    texts = [data[i:i + 320] for i in range(0, len(data) - 320, 320)]
    tracemalloc.start()
    try:
        assert not np.concatenate(suffix_dedup.repeated_windows(texts, np.ones(len(texts), int), 200)).any()
        assert tracemalloc.get_traced_memory()[1] < 100 << 20
    finally:
        tracemalloc.stop()


def test_strings_around_a_frequent_phrase(spark, monkeypatch):
    # Made-up texts: one phrase in many surroundings, some of them shared, and a row that is there many times.
    phrase = (" ".join(words(3, 60)).encode()[:230]).decode(errors="ignore")
    rows = [(i, f"{' '.join(words(100 + i % 35, 60))}{phrase[i % 3 * 60:]}{' '.join(words(200 + i, 60))}", "x") for i in range(40)]
    rows += [(50, f"{phrase} {' '.join(words(300, 60))}", "x")] * 30
    texts, largest = [r[1].encode() for r in rows], 8
    seen = collections.Counter(t[i:i + 200] for t in texts for i in range(len(t) - 199))
    want = sorted((r[0], i) for r, t in {r[0]: (r, r[1].encode()) for r in rows}.values() for i in range(len(t) - 199) if seen[t[i:i + 200]] > 1)

    merge = suffix_dedup.repeated_windows

    def bounded(parts, weights, window):
        assert len(parts) <= largest
        return merge(parts, weights, window)

    monkeypatch.setattr(suffix_dedup, "repeated_windows", bounded)
    monkeypatch.setattr(suffix_dedup, "_TOGETHER", 0)  # one anchor at a time
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("doc_id as doc", "cast(text as binary) as text")
    found = suffix_dedup.repeated_ranges(docs, 200, crowd=largest).collect()
    assert sorted({(r.doc, i) for r in found for i in range(r.start, r.stop)}) == want


def test_common_lines(spark, nothing):
    line = "A line of more than forty code points, ééé."
    rows = [(i, f"{i}\n {line.replace('A', 'a')} \nend", "x") for i in range(6)] + [(9, None, "x"), (10, f"{line}\n{line}", "x")]
    got = {r.doc_id: r.lines for r in line_dedup.drop_common_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(got[i].kept == f"{i}\nend" and (got[i].n_lines, got[i].n_dropped) == (3, 1) for i in range(6))
    assert got[10].kept == f"{line}\n{line}" and got[10].n_dropped == 0  # the largest id keeps its lines
    assert (got[9].kept, got[9].n_lines, got[9].n_dropped) == ("", 1, 0)
    assert line_dedup.drop_common_lines(nothing).count() == 0


def test_byte_bpe_in_chunks(docs, nothing):
    path = vocabulary.rank_file(RANKS)
    for chunk, overlap in ((100, 40), (100, 4), (32_768, 1_024)):  # the second often finds no common boundary
        got = byte_bpe.digest(*byte_bpe.encode_documents(docs.union(docs), path, chunk, overlap), path).collect()
        assert len(got) == 2 * len(corpus())
        texts = {row[0]: (row[1] or "").encode() for row in corpus()}
        for row in got:
            ids = vocabulary.encode(path, texts[row.doc_id])
            assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
            assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id]).hexdigest()
    assert byte_bpe.digest(*byte_bpe.encode_documents(nothing, path), path).count() == 0


def test_ids_equal_the_tokenizers_library():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary.rank_file("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    for text in [r[1] or "" for r in corpus()] + ["it's  \n\n we're<|endoftext|> 12ab 　x", "\x1c\x85 ​ "]:
        assert vocabulary.encode(vocabulary.rank_file(RANKS), text.encode()).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_packing(docs, nothing):
    path = vocabulary.rank_file(RANKS)
    pieces = packing.pack(docs, path, length=64, group_bytes=20_000).toPandas()
    for doc, text, _ in corpus():
        own = pieces[pieces.doc_id == doc].sort_values("start")
        want = vocabulary.encode(path, (text or "").encode()).tolist() + [1]
        assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == want and (own.doc_tokens == len(want)).all()
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]]
    for _, parts in pieces.sort_values("offset").groupby("sequence_id"):
        assert parts.offset.tolist() == [0, *parts.length.cumsum()[:-1]]
        total = int(parts.length.sum())
        assert total <= 64 and total & (total - 1) == 0  # no padding
    assert packing.pack(nothing, path).count() == 0


def test_first_fit_decreasing_takes_the_first_bin():
    assert packing.first_fit_decreasing([3, 7, 5, 4, 1], 10) == [[1, 0], [2, 3, 4]]


@pytest.mark.parametrize("n, percent", [(3, 90), (5, 80)])
def test_jaccard_groups(docs, nothing, n, percent):
    sets = {row[0]: set(jaccard_join.shingles((row[1] or "").encode(), n).tolist()) for row in corpus()}
    least = {i: i for i in sets}
    for _ in sets:  # spread the least id along links until it is everywhere
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    least[i] = min(least[i], least[j])
    got = {r.id: r for r in jaccard_join.near_groups(docs, n, percent, block=4).collect()}
    assert {i: r.component for i, r in got.items()} == least and len(set(least.values())) < len(least)
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    assert jaccard_join.near_groups(nothing, n, percent).count() == 0


@pytest.mark.parametrize("percent", [80, 90])
def test_near_sets_share_one_of_few_signatures(percent):
    rng = np.random.default_rng(5)
    for size in range(20, 900, 11):
        differ = size * (100 - percent) // percent  # the most features by which a set of this size differs from one like it
        features = rng.integers(0, 1 << 63, size + differ, np.uint64)
        one, other = (jaccard_join.signatures(np.sort(x), percent) for x in (features[:size], features))
        assert len(np.intersect1d(one, other)) and len(one) <= 2 * (differ + 1) + jaccard_join.SMALL


def test_equal_sets_look_for_candidates_once(spark, monkeypatch):
    find, sizes = jaccard_join.candidate_links, []

    def counted(described):
        sizes.append(described.count())
        return find(described)

    monkeypatch.setattr(jaccard_join, "candidate_links", counted)
    text = " ".join(words(5, 80))
    rows = [(i, text if i % 2 else f"{text} more") for i in range(20)] + [(20, " ".join(words(6, 80)))]
    got = jaccard_join.near_groups(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90)
    assert {r.id: r.component for r in got.collect()} == {**{i: 0 for i in range(20)}, 20: 20}
    assert sizes == [3]


def test_one_of_several_equal_rows_stays_whole(spark):
    # Made-up texts: repeated rows, copies without an id, and a near copy of a row without one.
    a, b, c, d = (" ".join(words(seed, 80)) for seed in range(400, 404))
    rows = [(1, a), (1, a), (None, b), (None, b), (7, c), (5, c), (None, c), (None, d), (9, f"{d} x"), (10, None), (None, None)]
    docs = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], "doc_id long, text string, n_chars long").repartition(3)
    near = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    got = corpus_pipeline.drop_repeated_strings(spark, near, "").collect()
    assert near.columns == docs.columns
    assert collections.Counter((r.doc_id, r.text or "") for r in got) == collections.Counter([(1, a), (None, b), (5, c), (9, f"{d} x"), (10, ""), (None, "")])


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 101)], "a long, b long")
    got = {r.id: r.component for r in components.connected_components(edges).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_near_vectors(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] + rng.normal(size=8) * (0.05 + i % 5 / 10)).tolist()) for i in range(120)]
    rows += [(200, rows[0][1]), (201, [0.0] * 8), (202, None), (203, [None] * 8), (204, [float("nan")] * 8), (205, [x * 1e200 for x in rows[0][1]])]
    got = {r.id: r for r in cover_tree.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), block=40).collect()}
    at, points = cover_tree.unit([row[1] for row in rows])
    linked, ids = points @ points.T >= 0.9, np.array([rows[i][0] for i in at])
    np.fill_diagonal(linked, False)
    least = dict(zip(ids, ids))
    for _ in ids:
        for i, row in zip(ids, linked):
            least[i] = min([least[i], *(least[j] for j in ids[row])])
    assert {i: got[i].n_links for i in ids} == dict(zip(ids, linked.sum(axis=1))) and linked.any()
    assert {i: got[i].component for i in ids} == least
    assert all((got[i].n_links, got[i].component) == (0, i) for i in (201, 202, 203, 204))


def test_trees_of_vectors_meet_without_a_shuffle(spark, monkeypatch, capsys):
    stored = cover_tree.stored

    def explained(df, job):
        if job == "vector-links":
            df.explain()
        return stored(df, job)

    monkeypatch.setattr(cover_tree, "stored", explained)
    points = np.random.default_rng(2).normal(size=(60, 16)).astype(np.float32)
    rows = [(i, points[i % 50].tolist()) for i in range(60)]
    got = cover_tree.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), block=8)
    assert {r.id: (r.n_links, r.component) for r in got.collect()} == {i: (int(i % 50 < 10), i % 50) for i in range(60)}
    plan = capsys.readouterr().out
    assert "MapInArrow" in plan and "Exchange" not in plan


def test_phrase_fingerprints(docs, nothing):
    texts = {row[0]: row[1] or "" for row in corpus()}
    got = {r.doc_id: r for r in phrase_fingerprint.compare_with_next(docs, blocks=4).collect()}
    order = sorted(texts, reverse=True)
    for doc, following in zip(order, order[1:] + order[:1]):
        text, cut = texts[doc], len(texts[doc]) // 3
        edited = (text[:len(text) - cut] + texts[following][:cut]).encode()
        row, prints = got[doc], [phrase_fingerprint.fingerprint(t) for t in (text.encode(), edited, texts[following].encode())]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited).hexdigest())
        assert (row.fingerprint, row.edited_fingerprint) == (prints[0].hex(), prints[1].hex())
        assert row.near_next == phrase_fingerprint.likeness(prints[0], prints[2])
    assert phrase_fingerprint.compare_with_next(nothing).count() == 0


def test_quality_on_held_out_documents(spark, sf01):
    docs, labels = spark.read.parquet(f"{sf01}/documents.parquet"), spark.read.parquet(f"{sf01}/labels.parquet")
    known = labels.selectExpr("doc_id as id", "quality = 1 as good")
    scored = quality.resample(docs, known.filter("id % 3 <> 0"), result="drawn")
    got = scored.join(known.filter("id % 3 = 0"), F.col("doc_id") == F.col("id")).select("drawn.kept", "good").collect()
    assert np.mean([r.kept == r.good for r in got]) > 0.95
    few = quality.resample(docs, known, keep=100, result="drawn").filter("drawn.kept")
    assert few.count() == 100


def test_chance_decides_between_documents_of_like_weight(spark):
    # Made-up texts, from wholly unlike the good ones to wholly like them.
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choice(("tea", "cup") if rng.random() * 400 < i else ("dog", "cat", "tea")) for _ in range(40))) for i in range(400)]
    docs = spark.createDataFrame([*rows, (400, None), (401, ""), (399, rows[399][1])], "doc_id long, text string")
    labels = spark.createDataFrame([(i, True) for i in range(300, 400, 5)], "id long, good boolean")
    draws = [quality.resample(docs, labels, keep=100, seed=seed).filter("doc_id < 399").select("doc_id", "quality.*").collect() for seed in (1, 1, 2, 3)]
    first, again, *others = [{r.doc_id for r in draw if r.kept} for draw in draws]
    assert first == again and first != others[0] != others[1]
    ranked = [r.doc_id for r in sorted(draws[0], key=lambda r: r.log_weight)]
    times = collections.Counter(i for drawn in (first, *others) for i in drawn)
    light, middle, heavy = (sum(times[i] for i in ranked[at:at + 133]) for at in (0, 133, 266))
    assert light < middle < heavy < 3 * 133
    assert quality.resample(docs.limit(0), labels).count() == 0


def test_main_text(spark):
    # Made-up pages that are not among the training pages.
    page = ("<body><div class='menu'><a href='/'>Start</a></div><article><h1>Tea &amp; cake</h1><p>Warm  the\n pot<br>first.<p>Pour.<script>x('</p>')</script></article>"
            "<div class='comments'><p>I prefer coffee.</p></div><footer>Imprint</footer>")
    rows = [(1, page), (2, None), (3, ""), (4, "<p")]
    got = {r.page_id: r.text for r in main_text.extract(spark.createDataFrame(rows, "page_id long, html string")).collect()}
    assert got[1] == "Tea & cake\nWarm the pot first.\nPour." and got[2] == got[3] == ""


@pytest.mark.parametrize("before, inside", [
    ("<head><title>Tea</title><meta charset='utf-8'><body>", ""),  # </head> can be left out
    ("<head><title/><script src='x.js'/></head><body>", "<svg class='icon'/>"),
    ("<body>", "<svg><path d='M0'>"),
    ("<body>", "<svg><svg/><svg><text>no</text></svg><text>no</text></svg><button><b>no</b></button>"),
    ("<body>", "<style>p > a {}</style><script>'<svg>'</script>")])
def test_text_after_silent_elements(before, inside):
    # Made-up pages.
    page = f"<html>{before}<article><h1>Tea</h1><p>Warm the pot.{inside}</p><p>Pour <math><mi>x</mi><mo>+</mo><mn>1</mn><annotation>x + 1</annotation></math> cups.</p></article><svg></svg>"
    assert [text for _, text in main_text.parse(page)[1]][-3:] == ["Tea", "Warm the pot.", "Pour x+1 cups."]
    assert main_text.main_text(page, main_text.Model(main_text.PAGES)) == "Tea\nWarm the pot.\nPour x+1 cups."


def test_preferences(spark):
    # Made-up chats.
    start = [(0, "user", "Hi"), (1, "assistant", "Hello"), (2, "user", "2 + 2?")]
    turns = [(1, side, *turn) for side in (True, False) for turn in [*start, (3, "assistant", "4" if side else "5")]]
    turns += [(2, True, 0, "user", None), (2, False, 0, "user", None), (3, True, 0, "assistant", "Only chosen"), (None, True, 0, "user", "x"), turns[0]]
    got = {r.pair_id: r for r in preferences.format_pairs(spark.createDataFrame(turns, "pair_id long, chosen boolean, turn int, role string, text string")).collect()}
    assert got[1].prompt == "<|user|>\nHi<|end|>\n<|assistant|>\nHello<|end|>\n<|user|>\n2 + 2?<|end|>\n" and got[1].n_shared == 3
    assert [tuple(x) for x in got[1].chosen] == [("<|assistant|>\n", False), ("4<|end|>\n", True)]
    assert [tuple(x) for x in got[1].rejected] == [("<|assistant|>\n", False), ("5<|end|>\n", True)]
    assert (got[2].n_shared, got[2].chosen, got[2].rejected) == (1, [], [])
    assert (got[3].prompt, got[3].rejected) == ("", []) and set(got) == {1, 2, 3}


def test_stars_connect_what_the_edges_connect():
    from quizlake.llm.jaccard_join import stars

    edges = np.array([(9, 4), (4, 7), (7, 9), (5, 5), (30, 20), (20, 31), (31, 32), (3, 32)], np.int64)
    assert sorted(map(tuple, stars(edges).tolist())) == [(3, 20), (3, 30), (3, 31), (3, 32), (4, 7), (4, 9)]
    chain = np.column_stack([np.arange(1, 1000), np.arange(999)])[::-1]
    assert {tuple(e) for e in stars(chain).tolist()} == {(0, i) for i in range(1, 1000)}
    assert stars(np.empty((0, 2), np.int64)).shape == (0, 2)
