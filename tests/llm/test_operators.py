"""Operators against brute force, exact round trips and held-out labels, on small rows."""

from __future__ import annotations

import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quill.llm import bpe, chat, components, decontamination, html, jobs, knn, language, quality, simhash
from quill.llm import toxicity, urls

DOC = "doc_id long, text string"
RULES = [("org", "/", "allow"), ("a.org", "/x", "block"), ("a.org", "/xy/", "allow"), ("com", "/d", "block")]
URLS = [
    None, "", "plain", "http://", "HTTP://B.A.ORG/x1", "http://a.org?x/", "http://a.org/xy/z#/x", "s://ba.org/x",
    "http://a.com/de/x://c", "http://..com/d", "http://é.com/É", "http://" + "a." * 500 + "com/d" + "x" * 9000,
]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.read_vocabulary(jobs.default_vocabulary())


def test_url_rules_match_brute_force(spark):
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS * 2)], "page_id long, url string, rule string")

    def judged(url):
        if url is None or "://" not in url:
            return "", "", None, "allow"
        rest = url.split("://", 1)[1]
        end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
        host = rest[:end].translate({i: i + 32 for i in range(65, 91)})
        path = rest[end:].split("?")[0].split("#")[0]
        fits = [r for r in RULES if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
        best = max(fits, key=lambda r: len(r[0] + r[1]), default=None)
        return host, path, best and best[0] + best[1], best[2] if best else "allow"

    got = urls.verdicts(pages, rules).select("page_id", "host", "path", "rule", "verdict").collect()
    assert Counter(map(tuple, got)) == Counter((i, *judged(u)) for i, u in enumerate(URLS * 2))
    assert {r.verdict for r in urls.verdicts(pages, rules.limit(0), default="block").collect()} == {"block"}


def test_bpe_equals_the_tokenizers_library(vocabulary):
    from tokenizers import Tokenizer

    known = Tokenizer.from_file(jobs.default_vocabulary())
    own = bpe.Vocabulary(vocabulary)
    rng = random.Random(1)
    texts = ["", "a" * 3000, "<|endoftext|>x<|endoftext|>", "\x00\n\n \t x", " don't WE'LL ", "İ😀漢字", "ththth" * 50]
    for _ in range(1500):
        letters = rng.choice(["ab", "abc ", "the rainst", "éèa ", "!?. ", "aA1 '", "😀漢a "])
        texts.append("".join(rng.choice(letters) for _ in range(rng.choice([3, 12, 60]))))
    for text in texts:
        ids = known.encode(text, add_special_tokens=False).ids
        assert own.encode(text).tolist() == ids, text
        assert own.decode(np.array(ids, int)) == known.decode(ids, skip_special_tokens=False)


def test_bpe_rows_take_nulls_repeats_and_long_texts(spark, vocabulary, monkeypatch):
    monkeypatch.setattr(bpe, "PIECE_BYTES", 20)
    long_text = "the end, 12 é\n" * 30_000
    texts = [(1, "the end"), (1, "the end"), (2, None), (3, ""), (4, long_text), (5, "x <|endoftext|>")]
    docs = spark.createDataFrame(texts, DOC).selectExpr("'kept' as lang", "text", "1 as tokens", "doc_id", "2 as decoded")
    coded = bpe.coded(docs.coalesce(1), vocabulary)
    assert coded.columns == ["lang", "text", "doc_id", "tokens", "decoded"]
    rows = coded.collect()
    assert [(r.lang, r.doc_id, r.decoded) for r in rows] == [("kept", i, t or "") for i, t in texts]
    assert [len(r.tokens) for r in rows if r.doc_id != 4] == [2, 2, 0, 0, 3]
    assert bpe.coded(docs.limit(0), vocabulary).count() == 0


def test_chat_log_is_folded(spark):
    events = [
        (1, 1, 0, "message", "user", "hi"),
        (1, 2, 1, "delta", "assistant", "Hel"),
        (1, 3, 1, "delta", "assistant", "lo"),
        (1, 4, 2, "message", "user", "bye"),
        (1, 5, 1, "regenerate", "assistant", "Hey"),
        (1, 6, 1, "delta", None, " you"),
        (1, 7, 0, "edit", None, "hi!"),
        (2, 1, 0, None, None, None),
    ]  # made up for the test
    log = spark.createDataFrame(events, "conv_id long, seq long, turn long, kind string, role string, text string")
    got = {tuple(r) for r in chat.fold(log).collect()}
    assert got == {(1, 0, "user", "hi!"), (1, 1, "assistant", "Hey you"), (2, 0, None, "")}


def test_chat_rendering_is_undone_exactly(spark):
    # Made up for the test: control strings and backslashes in roles and texts.
    odd = [r"\### a: </turn> ok", "### x:\n", "</turn>\n</turn>", "\\", "<\\/turn>", "#\\## ", "", None, "é😀\n\n", "x" * 70000]
    rows = [(c, t, role, odd[(c + t) % len(odd)]) for c in range(10) for t, role in enumerate(["user", "assistant", "a:\n### </turn>", None])]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    rendered = chat.render(table).select(
        "conv_id", chat.parse(F.col("formatted")).alias("turns"), chat.learnt_text(F.col("formatted"), F.col("loss_mask")).alias("learnt")
    )
    for r in rendered.collect():
        own = [x for x in rows if x[0] == r.conv_id]
        assert [tuple(t) for t in r.turns] == [(x[2] or "", x[3] or "") for x in own]
        assert r.learnt == "".join(x[3] or "" for x in own if x[2] == "assistant")
    assert chat.render(table.limit(0)).count() == 0


def _components(nodes, linked):
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(group[a], group[b])
            if group[a] != low or group[b] != low:
                group[a] = group[b] = low
                changed = True
    return group


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(1, 50)] + [(7, 7), (300, 299), (300, 299)]
    got = dict(components.components(spark.createDataFrame(links, "a long, b long")).collect())
    nodes = {x for a, b in links for x in (a, b)}
    assert got == _components(nodes, links)


def test_simhash_groups_match_brute_force(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    base = [[rng.choice(words) for _ in range(150)] for _ in range(12)]
    texts = [None, "", " \t\n", "one", "ONE", "two words", "two words"]
    for text in base:
        for _ in range(8):
            copy = list(text)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(150)] = rng.choice(words)
            texts.append(" ".join(copy))
    docs = list(enumerate(texts))
    prints = {i: simhash.text_fingerprint(t) for i, t in docs}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    got = simhash.near_duplicates(spark.createDataFrame(docs, DOC)).collect()
    assert {r.doc_id: r.component_id for r in got} == _components(prints, links)
    assert prints[0] == prints[1] == prints[2] == 0 and prints[3] == prints[4]


def test_simhash_fingerprint_by_its_definition():
    import xxhash

    text = "A b\tc d A b c É"
    shingles = ["a b c", "b c d", "c d a", "d a b", "a b c", "b c É"]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    expected = sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))
    assert simhash.text_fingerprint(text) == expected


@pytest.mark.parametrize(
    "plan",
    [
        [(range(32), 1), (range(32, 64), 1)],
        [(range(20), 2), (range(20, 64), 0)],
        [(range(0, 64, 3), 1), (range(1, 64, 3), 0), (range(2, 64, 3), 0)],
    ],
)
def test_unequal_thresholds_lose_no_pair(spark, monkeypatch, plan):
    rng = random.Random(2)
    values = {rng.getrandbits(64) for _ in range(15)}
    values |= {v ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5))) for v in list(values) for _ in range(12)}
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    monkeypatch.setattr(simhash, "plan", lambda prints, distance: [(list(g), t) for g, t in plan])
    got = {tuple(r) for r in simhash.close_pairs(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).collect()}
    assert got == {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 3}


def test_thresholds_are_allocated_at_least_cost():
    from itertools import product

    rng = random.Random(3)
    costs = [[0.0, *sorted(rng.random() for _ in range(4))] for _ in range(3)]
    cost, thresholds = simhash.allocate(costs)
    ways = [w for w in product(range(5), repeat=3) if sum(w) == 4]
    assert cost == pytest.approx(min(sum(c[u] for c, u in zip(costs, w, strict=True)) for w in ways))
    assert sum(t + 1 for t in thresholds) == 4


def test_top_k_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(knn, "GROUP_QUERIES", 5)
    monkeypatch.setattr(knn, "BLOCK_VECTORS", 40)
    monkeypatch.setattr(knn, "LANDMARKS", 30)
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in rng.normal(size=6) + 3 * (i % 3)]) for i in range(150)]
    rows += [(200 + i, rows[0][1]) for i in range(40)]  # ties
    rows += [(300, None), (301, [None] * 6), (305, [float("nan")] * 6), (310, [float("inf")] * 6), (315, [1.0]), (320, [])]
    got = {tuple(r) for r in knn.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 5 == 0, 4).collect()}
    usable = {i: [int(np.floor(256 * x)) for x in v] for i, v in rows if v is not None and all(x is not None and np.isfinite(x) for x in v)}
    expected = set()
    for q in usable:
        if q % 5 == 0:
            scored = sorted((-sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items() if i != q)
            expected |= {(q, r + 1, i, -s) for r, (s, i) in enumerate(scored[:4])}
    assert got == expected


def test_repeated_rows_count_as_one_vector(spark):
    vectors = {i: [10.0 - i, 1.0] for i in range(11)}
    rows = [(i, v) for i, v in vectors.items() for _ in range(6)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {tuple(r) for r in knn.top_k(table, F.col("vec_id") == 0, 5, scale=1.0).collect()}
    scored = sorted((-sum(a * b for a, b in zip(vectors[0], v, strict=True)), i) for i, v in vectors.items() if i)
    assert got == {(0, r + 1, i, -s) for r, (s, i) in enumerate(scored[:5])}


def test_decontamination_finds_altered_passages(spark):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(2000)]

    def some(n):
        return [rng.choice(words) for _ in range(n)]

    items = [(i, some(rng.randint(13, 40))) for i in range(20)]
    docs, planted = [(9000, None), (9001, ""), (9002, " ".join(some(300))), (9003, " ".join(items[0][1][:8]))], set()
    for d in range(200):
        item, text = rng.choice(items)
        text = list(text)
        for start in range(2, len(text) - 1, 9):
            text[start] = "changed"
        docs.append((d, " ".join(some(rng.randint(0, 30)) + text).upper() + "! " + " ".join(some(20))))
        planted.add((d, item))
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in items] + [(99, None)], "item_id long, text string")
    table = spark.createDataFrame(docs, DOC)
    assert {(r.doc_id, r.item_id) for r in decontamination.overlaps(table, benchmark).collect()} == planted
    assert decontamination.overlaps(table, benchmark.limit(0)).count() == 0


def test_main_text_of_two_layouts(spark):
    # Made up for the test: a page with an article element, and one without.
    plain = (
        "<head><title>T</title></head><body class='with-sidebar'><header><h1>Site</h1></header><div class='main-menu'>Home</div>"
        "<div class=cookie-notice>Cookies</div><div class=post><h2>Title {0}</h2><p>One &amp; {0}<p>Two <b>bo</b>ld<br>line"
        "<ul><li>a<li>b {0}</ul><script>x='</p>'</script></div><form>Search</form><div class=comments><p>nice {0}</div><footer>c</footer>"
    )
    marked = "<nav>x</nav><main><article><h1>Head {0}</h1><p title='a>b'>Body</p><div id=share>Tweet</div></article><section id=comments>hi {0}</section></main>"
    rows = [(f"http://{h}.org/{i}", t.format(i)) for h, t in (("a", plain), ("b", marked)) for i in range(4)]
    rows += [(None, None), ("http://c.org", ""), ("http://d.org", "<" * 9000), ("http://e.org", "<div>" * 900 + "deep")]
    got = {r.url: r.text for r in html.main_text(spark.createDataFrame(rows, "url string, html string")).collect()}
    assert got["http://a.org/1"] == "Title 1\n\nOne & 1\n\nTwo bold line\n\na\n\nb 1"
    assert got["http://b.org/2"] == "Head 2\n\nBody"
    assert got[None] == got["http://c.org"] == "" and got["http://e.org"] == "deep"


def test_layouts_of_one_host_are_told_apart(spark):
    # Made up for the test: both layouts on one host, and on pages without a host.
    layouts = ["<nav>x</nav><article><p>Story {0}</article>", "<nav>x</nav><div><h1>Head {0}</h1><p>Old story {0}</div>"]
    rows = [(f"{site}{i}", layouts[i % 2].format(i)) for site in ("http://a.org/", "page") for i in range(6)]
    got = {r.url: r.text for r in html.main_text(spark.createDataFrame(rows, "url string, html string")).collect()}
    texts = ["Story {0}", "Head {0}\n\nOld story {0}"]
    assert got == {f"{site}{i}": texts[i % 2].format(i) for site in ("http://a.org/", "page") for i in range(6)}


def test_a_host_is_summed_up_by_few_texts(spark):
    # Made up for the test: class names that differ on every page, as tags and titles do.
    page = "<div class='post tag-{0} about{0}x'><p>Story {0}, told at length</div><div class='{0}y'><p>Our shop</div>"
    words = ["".join(chr(97 + int(d)) for d in str(i)) for i in range(40)]
    rows = [(f"http://a.org/{w}", page.format(w)) for w in words]
    table = spark.createDataFrame(rows, "url string, html string")
    assert [len(r.recurring) for r in html.recurring_texts(table.withColumn("host", F.lit("a.org"))).collect()] == [1]
    assert {r.text for r in html.main_text(table).collect()} == {f"Story {w}, told at length" for w in words}


def test_an_article_on_many_pages_comes_back_whole(spark):
    # Made up for the test: twenty versions of one press release among thirty pages, or on all of a host.
    words = "amber birch cedar dune ember fjord grove heath islet jetty knoll ledge marsh north oasis pines quarry ridge shoal tundra".split()
    release = "<article><h1>New bridge opens</h1><p>The bridge was opened today.<p>Traffic starts in {0}.<p>It took nine years.</article>"
    pages = [release.format(w) for w in words]
    others = [f"<article><h1>{w}</h1><p>All about {w} and more of {w}.</article>" for w in words[:10]]
    rows = [(f"https://a.org/{i}", p) for i, p in enumerate(pages + others)]
    rows += [(f"https://b.org/{i}", p) for i, p in enumerate(pages)]
    got = {r.url: r.text for r in html.main_text(spark.createDataFrame(rows, "url string, html string")).collect()}
    for i, w in enumerate(words):
        expected = f"New bridge opens\n\nThe bridge was opened today.\n\nTraffic starts in {w}.\n\nIt took nine years."
        assert got[f"https://a.org/{i}"] == got[f"https://b.org/{i}"] == expected


def test_a_menu_is_left_out_at_any_depth(spark):
    page = "<div>" * 100 + "<nav>Home</nav><article><div class=share>Tweet</div><p>Story</article>" + "</div>" * 100
    table = spark.createDataFrame([("https://a.org/1", page)], "url string, html string")
    assert html.main_text(table).first().text == "Story"


def test_a_notice_inside_every_article_is_template(spark):
    # Made up for the test: nothing but its recurrence tells the notice from the story.
    page = "<article><h1>Head {0}</h1><p>Call now and save<p>Story {0}<p>{1}</article>"
    rows = [(f"http://a.org/{i}", page.format(i, "Shared" if i % 3 == 0 else f"End {i}")) for i in range(30)]
    rows += [(f"http://copies.org/{i}", page.format(0, "Same")) for i in range(30)]
    got = {r.url: r.text for r in html.main_text(spark.createDataFrame(rows, "url string, html string")).collect()}
    assert got["http://a.org/3"] == "Head 3\n\nStory 3\n\nShared"
    assert got["http://a.org/4"] == "Head 4\n\nStory 4\n\nEnd 4"
    assert got["http://copies.org/5"] == "Head 0\n\nCall now and save\n\nStory 0\n\nSame"


def test_language_of_unseen_texts(spark):
    rng = random.Random(7)
    parts = {"xx": ["tha", "ing", "her"], "yy": ["éau", "ois", "vel"]}

    def text(lang):
        return " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(30))

    known = [(i, text(lang), lang) for i, lang in enumerate(["xx", "yy"] * 30)] + [(900, None, "xx"), (901, "zz", None)]
    docs = spark.createDataFrame(known, f"{DOC}, lang string")
    model = language.train(docs)
    new = [(i, text(lang), lang) for i, lang in enumerate(["xx", "yy"] * 10)] + [(50, None, "und"), (51, "12 !?", "und")]
    new += [(60 + i, t, "und") for i, t in enumerate(["😀🎉 👍", "£20", "€ 5,00 – €€ 9…", "———"])] + [(70, "éau 5 €", "yy")]
    table = spark.createDataFrame(new, f"{DOC}, truth string")
    found = table.select("truth", language.identify("text", model, docs).alias("f")).collect()
    assert all(r.f.lang == r.truth and 0 <= r.f.score <= 1 for r in found)
    assert {r.f.score for r in found if r.truth == "und"} == {0}
    nothing = language.train(docs.limit(0))
    assert table.select(language.identify("text", nothing, docs).alias("f")).where("f.lang != 'und'").count() == 0


def _labelled(spark, data):
    docs, labels = jobs.read(spark, data, "documents"), jobs.read(spark, data, "labels")
    return docs, labels, jobs.bucket("doc_id", 3) == 1


def test_quality_of_held_out_documents(spark, sf001):
    docs, labels, held_out = _labelled(spark, sf001)
    weights = quality.train(docs, labels.where(~held_out))
    scored = docs.where(held_out).join(labels, "doc_id").select("quality", quality.score("text", weights, docs).alias("p"))
    rows = scored.where("quality is not null").collect()
    assert np.mean([(r.p >= 0.5) == r.quality for r in rows]) > 0.97
    blank = quality.train(docs, labels.limit(0))
    assert {r.p for r in docs.limit(5).select(quality.score("text", blank, docs).alias("p")).collect()} == {0.5}


def test_toxicity_of_held_out_documents(spark, sf001):
    docs, labels, held_out = _labelled(spark, sf001)
    chain = toxicity.train(docs, labels.where(~held_out), jobs.TOXICITY_CATEGORIES)
    p = toxicity.categories("text", chain, docs)
    rows = docs.where(held_out).join(labels, "doc_id").select("toxic", toxicity.is_toxic(p, chain, "toxic").alias("found")).collect()
    hits = Counter((r.toxic, r.found) for r in rows)
    assert hits[1, True] > 0.5 * (hits[1, True] + hits[1, False])
    assert hits[0, True] < 0.03 * hits[0, False]
    blank = toxicity.train(docs, labels.limit(0), jobs.TOXICITY_CATEGORIES)
    assert docs.where(toxicity.is_toxic(toxicity.categories("text", blank, docs), blank, "toxic")).count() == 0


def test_fitting_a_category_takes_less_memory_than_its_sample(monkeypatch):
    monkeypatch.setattr(toxicity, "BITS", 12)
    made = np.random.default_rng(5)
    index = [np.sort(made.choice(4000, 3000, replace=False)).astype(np.uint32) for _ in range(300)]
    value = [np.full(3000, 0.02, np.float32)] * 300
    sample = pa.table({
        "doc_id": range(300), "_order": made.permutation(300), "toxic": [int(1 in i) for i in index],
        "index": [i.tobytes() for i in index], "value": [v.tobytes() for v in value],
    })
    earlier = made.random((300, 1))
    found = []
    for table in (sample, pa.concat_tables([sample[100:], sample[:100]])):
        tracemalloc.start()
        found.append(toxicity._fold_fit("toxic", earlier)((pa.scalar(0),), table))
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak < sample.nbytes / 4
    assert found[0].equals(found[1])
    assert len(found[0]["scores"][0].as_py()) == 8 * 100
