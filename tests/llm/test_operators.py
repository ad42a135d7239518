"""The corpus operators against plain-Python rules, on small rows made up for these tests."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from storelens.llm import decontamination, html_text, personal_data, quality, repeated_strings, sharding, similar_texts, toxicity, url_filter
from storelens.llm.fingerprints import word_sets

WORDS = [f"word{i}" for i in range(400)]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, empty texts, repeated rows, repeated keys, near copies, and columns with clashing names."""
    long = prose(1, 300)
    rows = [(1, long), (2, long), (2, long), (3, long + " one more"), (4, None), (5, ""), (None, "short text"),
            (6, prose(2, 80)), (6, prose(3, 80)), (7, "x" * 5000)]
    return spark.createDataFrame([(k, t, "kept", -1) for k, t in rows], "doc_id long, text string, quality string, shard int")


def test_similar_texts_match_pairwise_comparison(spark, odd):
    base = [random.Random(9).choices(WORDS, k=n) for n in (8, 30, 120, 400)]
    rows = []
    for i in range(60):
        words, rng = list(base[i % 4]), random.Random(i)
        for _ in range(rng.randint(0, 1 + len(words) // 40)):
            words[rng.randrange(len(words))] = "changed"
        rows.append((i, " ".join(words)))
    got = {r["doc_id"]: r["component_id"] for r in similar_texts.group_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    sets, want = {i: {*word_sets(t, 5).tolist()} for i, t in rows}, {i: i for i, _ in rows}
    for _ in rows:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    want[a] = want[b] = min(want[a], want[b])
    assert got == want
    groups = [tuple(r) for r in similar_texts.group_similar(odd).collect()]
    assert len(groups) == 10
    assert {(k, c) for k, _, c in groups if k in (1, 2, 3)} == {(1, 1), (2, 1), (3, 1)}
    assert (4, 0, 4) in groups and (5, 0, 5) in groups
    kept = similar_texts.keep_one(odd)
    assert kept.columns == odd.columns and kept.where("doc_id in (1, 2, 3)").count() == 1


def test_repeated_strings_match_brute_force(spark, odd):
    passage = prose(5, 40)
    rows = [(i, prose(i, 10 + i) + " é " + passage[i : 300 - i] + prose(i % 3, 30)) for i in range(12)]
    rows.append((12, "ab" * 400))
    found = repeated_strings.find_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    seen: set[bytes] = set()
    for r in sorted(found, key=lambda r: r["doc_id"]):
        raw = r["text"].encode()
        want = np.zeros(len(raw), bool)
        for i in range(len(raw) - 99):
            want[i : i + 100] |= raw[i : i + 100] in seen
            seen.add(raw[i : i + 100])
        assert (repeated_strings.covered(raw, r["repeats"]) == want).all()
    found = {(r["doc_id"], r["text"]): r["repeats"] for r in repeated_strings.find_repeats(odd).collect()}
    assert found[1, prose(1, 300)] is None and found[2, prose(1, 300)] and found[4, None] is None


def test_shards_are_balanced_and_gapless(spark, odd):
    rows = spark.range(5000).select(F.col("id").alias("doc_id"), (F.col("id") % 97 + 1).alias("size"))
    placed = sharding.assign(rows, 16, "size", ["doc_id"]).toPandas()
    assert len(placed) == 5000
    by_shard = placed.groupby("shard")
    assert by_shard["size"].sum().max() - by_shard["size"].sum().min() <= 2 * 97
    assert all(sorted(g["slot"]) == [*range(len(g))] for _, g in by_shard)
    assert sharding.assign(odd.withColumn("size", F.length("text")), 3, "size", ["text", "doc_id"]).count() == 10
    assert sharding.assign(rows.limit(0), 3, "size", ["doc_id"]).count() == 0


def test_personal_data_keeps_plain_spans_and_adds_confirmed_accounts():
    # Invented contact data; the card and account numbers only have valid check digits.
    text = "write a.b@mail.example.com or +1 (555) 010-9999, card 4111 1111 1111 1111, not 4111 1111 1111 1112; host 10.0.0.256 10.0.0.1 IBAN GB82 WEST 1234 5698 7654 32"
    kinds = [kind for kind, *_ in personal_data.find(text)]
    assert kinds == ["email", "ip", "card", "phone", "iban"]


def test_bank_accounts_end_where_their_country_says():
    # Invented account numbers that only have valid check digits.
    accounts = ["ES91 2100 0418 4502 0005 1332", "AT61 1904 3002 3457 3201", "BE68 5390 0754 7034", "GB82 WEST 1234 5698 7654 32", "NO93 8601 1117 947"]
    for account in accounts:
        for written in (account, account.replace(" ", "")):
            for after in ("", " BIC CAIXESBB", " 1234 5678", " A", ".", " " + accounts[0]):
                found = [(start, end) for kind, start, end, *_ in personal_data.find(f"IBAN {written}{after}") if kind == "iban"]
                assert found[0] == (5, 5 + len(written)) and len(found) == 1 + (accounts[0] in after)
    assert not [s for s in personal_data.find("IBAN ES91 2100 0418 4502 0005 1333 BIC") if s[0] == "iban"]


def test_every_term_of_the_examples_counts_for_toxicity(spark):
    rng = random.Random(4)
    insults = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=10)) for _ in range(120)]  # made-up words
    rows = [(i, f"{prose(i, 20)} {insults[i % 120]} {prose(-i, 20)}" if i < 960 else prose(i, 40), int(i < 960)) for i in range(3000)]
    examples = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(examples.drop("toxic"), examples.drop("text"))
    new = [(i, f"{prose(5000 + i, 30)} {word}") for i, word in enumerate(insults)] + [(-1 - i, prose(6000 + i, 30)) for i in range(50)] + [(500, None)]
    scores = {r["doc_id"]: r["toxicity"] for r in toxicity.score(spark.createDataFrame(new, "doc_id long, text string"), model).collect()}
    assert min(scores[i] for i in range(120)) > 0.5 > max(scores[-1 - i] for i in range(50))
    assert scores[500] == pytest.approx(0.32)
    told = toxicity.score(examples.where("doc_id = 7"), model, evidence="nearest").first()["nearest"]
    assert (told[0]["id"], told[0]["cosine"], told[0]["toxic"]) == ("7", pytest.approx(1, abs=1e-4), True)
    assert [e["cosine"] for e in told] == sorted((e["cosine"] for e in told), reverse=True)
    unlabelled = toxicity.fit(examples, examples.limit(0))
    assert {r["toxicity"] for r in toxicity.score(examples.limit(3), unlabelled).collect()} == {0.0}


def test_nearest_examples_equal_a_full_comparison():
    rng = random.Random(8)
    texts = [" ".join(rng.choices(WORDS[: 40 + i % 360], k=rng.randint(0, 90))) for i in range(900)]
    texts += texts[:40] + ["", "unknown"]
    counts = [dict(itertools.chain(*(c.items() for c in toxicity.term_counts(t)))) for t in texts]
    terms = sorted({t for c in counts for t in c})
    weights = toxicity.Weights((terms, np.linspace(1, 9, len(terms)) ** 2))
    vectors = [weights.vector(t) for t in texts]
    model = toxicity.Model(terms, weights.weights, 0.5, [*map(str, range(len(texts)))], np.zeros(len(texts)), np.array([len(f) for f, _ in vectors]),
                           np.concatenate([f for f, _ in vectors]), np.concatenate([v for _, v in vectors]))
    full = np.zeros((len(texts), len(terms)))
    for row, c in zip(full, counts):
        row[[terms.index(t) for t in c]] = [(1 + math.log(n)) * weights.weights[terms.index(t)] for t, n in c.items()]
        row /= np.linalg.norm(row) or 1
    for (found, cosines), row in zip(toxicity.Index(model).nearest(texts), full):
        want = full @ row
        best = np.sort(want[want > 5e-6])[::-1][: toxicity.NEIGHBOURS]
        assert np.allclose(cosines, best, atol=2e-5) and np.allclose(want[found], cosines, atol=2e-5) and len({*found}) == len(best)


def test_leaks_are_found_cut_and_explained(spark, odd):
    item = prose(20, 25)
    benchmark = spark.createDataFrame([("a", item), ("b", "Two Words"), ("c", None), ("d", "!!")], "item_id string, text string")
    clean, leaky = prose(21, 60), prose(22, 40) + ", " + item.upper() + ". " + prose(23, 40)
    docs = spark.createDataFrame([(1, clean), (2, leaky), (3, "has two words here")], "doc_id long, text string")
    hits = {r["doc_id"]: (r["leaks"]["n_hit"], r["leaks"]["n_items"]) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert hits == {1: (0, 0), 2: (25, 1), 3: (2, 1)}
    left = {r["doc_id"]: r["text"] for r in decontamination.remove_leaks(docs, benchmark).collect()}
    assert left[1] == clean and item.upper() not in left[2] and left[2].startswith(prose(22, 40))
    assert decontamination.remove_leaks(odd, benchmark.limit(0)).count() == 10


def test_quality_rules_keep_prose_and_drop_junk(spark, odd):
    kept = quality.keep_good(odd)
    assert kept.columns == odd.columns
    assert {r["doc_id"] for r in kept.collect()} == {1, 2, 3, 6}
    assert quality.first_failure(quality.Text("a b c d e f g h i j " * 9), ["repeated_words"]) == "repeated_words"


def test_distrust_flows_back_along_links(spark):
    pages = [("http://bad.net/x", ""), ("http://farm.com/a", '<a href="http://bad.net/1">'), ("http://fine.com/a", ""),
             ("http://fine.com/de/b", ""), (None, None), ("no host", "")]
    judged = url_filter.judge(spark.createDataFrame(pages, "url string, html string")).collect()
    assert {r["url"]: r["verdict"] for r in judged} == {
        "http://bad.net/x": "block", "http://farm.com/a": "block", "http://fine.com/a": "allow",
        "http://fine.com/de/b": "allow", None: "allow", "no host": "allow"}


def test_one_bad_link_among_many_blocks_no_host(spark):
    news = ("http://news.com/a", '<a href="http://x.com/1">' * 200 + '<a href="http://bad.net/1">')
    farm = ("http://farm.com/a", '<a href="http://x.com/1">' + '<a href="http://bad.net/1">' * 200)
    behind = ("http://behind.com/a", '<a href="http://farm.com/a">')
    pages = spark.createDataFrame([(*p, "kept") for p in (news, farm, behind, behind)], "url string, html string, host_verdict string")
    judged = url_filter.judge(pages)
    assert [(r["url"][7:11], r["verdict"], r["host_verdict"]) for r in judged.orderBy("url").collect()] == [
        ("behi", "block", "kept"), ("behi", "block", "kept"), ("farm", "block", "kept"), ("news", "allow", "kept")]
    assert url_filter.judge(pages.limit(0)).count() == 0


def test_spread_equals_plain_pagerank(spark):
    rng = random.Random(3)
    links = {(a, b): rng.randint(1, 9) for a in "abcdefgh" for b in rng.sample("abcdefgh", 3) if a != b}
    edges = url_filter.shares(spark.createDataFrame([(a, b, n) for (a, b), n in links.items()], "source string, target string, links long"))
    got = {r["host"]: r["score"] for r in url_filter.spread(edges, spark.createDataFrame([("a",), ("c",)], "host string")).collect()}
    out = {a: sum(n for (x, _), n in links.items() if x == a) for a in "abcdefgh"}
    want = {h: float(h in "ac") for h in "abcdefgh"}
    for _ in range(100):
        want = {h: 0.15 * (h in "ac") + 0.85 * sum(want[a] * n / out[a] for (a, b), n in links.items() if b == h) for h in want}
    assert all(got.get(h, 0) == pytest.approx(want[h], abs=2e-3) for h in want)


def test_main_text_leaves_boilerplate_out():
    page = """<header>Site</header><nav><a href=/>Home</a></nav><article><h1>Title &amp; more</h1><p>First <b>text</b>
    here<br>goes on<p>Second<div class="ad">Buy!</div></article><div id="comments"><p>I disagree</p></div><footer>(c)</footer>"""
    assert html_text.main_text(page) == "Title & more\n\nFirst text here goes on\n\nSecond"
    assert html_text.main_text("") == ""


def test_main_text_needs_no_wrapper():
    story, short = " ".join(f"story{i}" for i in range(60)), "Two short words here."
    for page, want in ((f"<p>{story}</p>", story), (f"<h1>Title</h1><p>{story}</p>", f"Title\n\n{story}"), (f"<p>{short}</p>" * 2, f"{short}\n\n{short}")):
        assert html_text.main_text(f"<nav><a href=/>Home</a></nav>{page}<footer>(c)</footer>") == want


def test_pages_keep_their_other_columns(spark):
    pages = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (3, "<p>Some words", "c"), (3, "<p>Some words", "c")], "page_id long, html string, text_ string")
    assert [tuple(r) for r in html_text.extract(pages).orderBy("page_id").select("page_id", "text", "text_").collect()] == [
        (1, "", "a"), (2, "", "b"), (3, "Some words", "c"), (3, "Some words", "c")]
    assert html_text.extract(pages.limit(0)).count() == 0


def test_main_text_is_found_inside_wrappers_named_like_boilerplate():
    story, remark, teaser = (" ".join(f"{w}{i}" for i in range(n)) for w, n in (("story", 60), ("remark", 30), ("teaser", 20)))
    others = f'<div class="related"><article><p>{teaser}</p></article></div>' * 5 + f'<div id="comments"><article class="comment-body"><p>{remark}</p></article></div>' * 5
    article = f'<article aria-label="The hidden cost"><p>{story}</p><p>See <a title="a hidden gem" href="/x">this page</a></p></article>'
    for page in (article, f'<div id="content"><p>{story}</p><p>See <a href="/x">this page</a></p></div>', f"<div><h1>{story}</h1><p>See this page</p></div>"):
        for before, after in (("", ""), ('<form id="aspnetForm">', "</form>"), ('<div class="layout has-sidebar">', "</div>"),
                              ('<form><div class="has-sidebar"><section>', "</section></div></form>")):
            html = f"<nav><a href=/>Home</a></nav>{before}{page}{others}{after}<footer>(c)</footer>"
            assert html_text.main_text(html) == f"{story}\n\nSee this page"
    assert html_text.main_text(f'<div class="cookie-notice"><p>{story}</p></div>') == ""
    assert html_text.main_text(f"<article><p hidden>{remark}</p><p aria-hidden='true'>x</p><p style='display: none'>y</p><p>{story}</p></article>") == story
