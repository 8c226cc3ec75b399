"""Token alignment, spelling variants and the URL filter against brute force on small made-up rows."""

import hashlib
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from quizlake.llm import spelling_variants, token_alignment, url_filter
from quizlake.llm.vocabulary import encoding, rank_file, token_bytes

RANKS, MODEL = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"
# Made-up texts: nulls, blanks, repeats, other scripts, special tokens as text, and a character that the model reads as a space.
TEXTS = [None, "", " ", "a", "The cat sat.", "The cat sat.", "  two  spaces \n and a\tbreak ", "naïve café 日本語 😀", "<s> <|endoftext|> <0x41>", "a▁b",
         "x" * 3000, "misaligned tokenisation of unbelievably long words " * 40, "a\n b", "  b \x85"]


def tokens(text: str) -> tuple[list, list]:
    """Ids and ends of both tokenizers, one text at a time."""
    model, names = token_alignment.pieces_model(rank_file(MODEL))
    found = [(encoding(rank_file(RANKS)).encode_ordinary(f" {text}"), token_bytes(rank_file(RANKS))), (model.encode(text), names)]
    if any(b"".join(table[i] for i in ids) != f" {text}".encode() for ids, table in found):
        return [], []
    return tuple(list(zip(ids, accumulate(len(table[i]) for i in ids))) for ids, table in found)


def groups_of(text: str | None) -> list[tuple[list, list]]:
    a, b = tokens(text) if text else ([], [])
    found, start = [], 0
    for end in sorted({e for _, e in a} & {e for _, e in b}):
        found.append(([i for i, e in a if start < e <= end], [i for i, e in b if start < e <= end]))
        start = end
    return found


@pytest.mark.parametrize("block", [1, 1 << 20])
def test_token_alignment_equals_brute_force(spark, block):
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(TEXTS)], "doc_id long, text string, key string")
    grouped = [groups_of(text) for text in TEXTS]
    linked = [Counter((x, y) for a, b in groups for x in a for y in b) for groups in grouped]
    count = Counter(pair for pairs in linked for pair in pairs)
    best = {}
    for (x, _), n in count.items():
        best[x] = max(n, best.get(x, 0))
    got = {row.doc_id: row for row in token_alignment.align(docs, rank_file(RANKS), rank_file(MODEL), block=block).collect()}
    assert len(got) == len(TEXTS)
    for i, (groups, pairs) in enumerate(zip(grouped, linked)):
        written = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        assert tuple(got[i]) == (
            i, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), sum(pairs.values()),
            sum(n for pair, n in pairs.items() if count[pair] == best[pair[0]]), sum(n * count[pair] for pair, n in pairs.items()),
            hashlib.sha256(written.encode()).hexdigest() if groups else "")
    assert got[9].n_a == 0 and got[10].n_a > 0
    assert token_alignment.align(docs.limit(0), rank_file(RANKS), rank_file(MODEL)).count() == 0


def test_merge_path_cuts_do_not_change_the_groups():
    rng = np.random.default_rng(4)
    a, b = (np.unique(np.append(rng.integers(1, 500, 200), 500)) for _ in range(2))
    whole = token_alignment.group_numbers(a, b)
    both = np.intersect1d(a, b)
    assert whole[0].tolist() == [int((both < x).sum()) for x in a]
    for work in (1, 2, 7, 64):
        i, j = token_alignment.merge_path(a, b, work)
        assert (np.diff(i) + np.diff(j)).max() <= work + 1
        assert all((x == y).all() for x, y in zip(whole, token_alignment.group_numbers(a, b, work)))


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    if len(a) > len(b):
        a, b = b, a
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_spelling_variants_equal_brute_force(spark):
    rng = random.Random(2)
    found = ["".join(rng.choice("abeé") for _ in range(rng.randint(4, 7))) for _ in range(500)] + ["straße", "strasse", "stra�e", "colour", "color", "ångström1"]
    runs = [(word, "x") for word in found for _ in range(rng.choice([1, 3, 4, 7, 15, 40]))] + [(None, "x")]
    rng.shuffle(runs)
    counts = {w: n for w, n in Counter(w for w, _ in runs if w).items() if len(w) >= 5 and n >= 3}
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    forms = {w: min(near[w], key=lambda x: (-counts[x], x)) for w in counts if near[w]}
    forms = {w: x for w, x in forms.items() if counts[x] >= 2 * counts[w]}

    def root(word: str) -> str:
        return root(forms[word]) if word in forms else word

    table = spark.createDataFrame(runs, "word string, n string")
    got = {tuple(row) for row in spelling_variants.group_spellings(table).collect()}
    assert got == {(w, forms.get(w), root(w), n, len(near[w]), counts.get(forms.get(w))) for w, n in counts.items()}
    assert any(root(w) != forms[w] for w in forms)
    assert spelling_variants.group_spellings(table.limit(0)).count() == 0


def test_word_runs_lower_only_ascii(spark):
    docs = spark.createDataFrame([(1, "It's ÉCOLE-x9Y ×"), (2, None), (3, "")], "doc_id long, text string")
    assert [r.word for r in spelling_variants.word_runs(docs).collect()] == ["it", "s", "École", "x", "y", "×"]


RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("net", "/es/", "allow"), ("bad.org", "", "block")]


def test_url_rules_and_aliases(spark):
    urls = ["http://a.org/x", "https://A.org/x/?utm_source=q&b=1#t", None, "nope", "", "http://www.example.com/en/1", "http://m.EXAMPLE.com/en/1?q=1", "http://b.net/es/2",
            "http://q.org", "http://q.org", "http://r.org/1", "http://x.bad.org", "http://notbad.org/", "http://s.org/a?page=2", "http://s.org/a"]
    pages = spark.createDataFrame([(i, url, "x") for i, url in enumerate(urls)], "page_id long, url string, rule string")
    links = spark.createDataFrame([
        ("http://a.org/x/?b=1", "http://bad.org/9"),            # blocks the alias with the parameter only
        ("http://q.org", "http://r.org/1"), ("http://r.org/1", "http://bad.org/5"), ("http://k.com/", "http://q.org/"),  # allow outweighs block
        ("http://s.org/a", "http://bad.org/7"), (None, "http://s.org/a?page=2")], "source string, target string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = {r.page_id: r for r in url_filter.judge(pages, rules, links).select("page_id", F.col("rule").alias("own"), "filter.*").collect()}
    assert len(got) == len(urls) and {r.own for r in got.values()} == {"x"}
    assert [got[i].verdict for i in range(len(urls))] == [
        "allow", "block", "allow", "allow", "allow", "allow", "block", "allow", "allow", "allow", "allow", "block", "allow", "allow", "block"]
    assert [got[i].rule for i in (5, 6, 7, 11, 12)] == ["www.example.com/en/", "example.com/en/", "net/es/", "bad.org", None]
    assert (got[1].host, got[1].path, got[2].host, got[3].path) == ("a.org", "/x/", "", "")
    assert url_filter.judge(pages.limit(0), rules, links).count() == 0
    assert url_filter.judge(pages, rules.limit(0), links.limit(0)).filter("filter.verdict = 'allow'").count() == len(urls)


def test_links_that_pages_declare(spark):
    pages = spark.createDataFrame([
        ("http://a.org/p/q", "<LINK href='/x?a=1&amp;b=2' rel=canonical>"), ("http://a.org/p", '<meta http-equiv="Refresh" content="0; URL=https://b.org/">'),
        ("http://c.org/", '<link rel="stylesheet" href="http://z.org/"><a href="http://z.org">'), ("http://u.org", None), (None, "<link rel=canonical href=http://z.org/>")],
        "url string, html string")
    assert {tuple(r) for r in url_filter.declared_links(pages).collect()} == {("http://a.org/p/q", "http://a.org/x?a=1&b=2"), ("http://a.org/p", "https://b.org/")}
