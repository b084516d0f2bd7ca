"""Mined phrases against counting every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from quill.llm import jobs, phrases

DOC = "lang string, text string"


def brute_force(docs, max_words=3, least=10, share=50, top=2000):
    counts = defaultdict(Counter)
    for lang, text in docs:
        lower = (text or "").translate({i: i + 32 for i in range(65, 91)})
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            for size in range(1, max_words + 1):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        wanted = {p: c for p, c in f.items() if len(p) > 1 and c >= least}
        covered = Counter()
        for p, c in wanted.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    covered[p[i : i + size]] = max(covered[p[i : i + size]], c)
        found = []
        for p, a in wanted.items():
            if 100 * covered[p] < share * a:
                cuts = [(1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, n, -score


def made_up(n: int) -> list[tuple[str | None, str | None]]:
    """Documents of random words with some fixed phrases among them."""
    rng = random.Random(n)
    fixed = ["New York City", "a b a b a", "of the", "Über é É", "x x x x", "tab\tbed  word"]
    docs = [("en", None), (None, "und one"), ("en", ""), ("fr", " .;!\n"), ("de", "only once"), ("en", "of the. " * 9000)]
    for _ in range(n):
        words = [rng.choice(fixed) if rng.random() < 0.3 else f"w{int(rng.paretovariate(0.7))}" for _ in range(50)]
        text = "".join(w + rng.choice([" "] * 8 + [". ", ", ", "\n", "\x0b", "\x1f", "  "]) for w in words)
        docs.append((rng.choice(["en", "en", "fr", None, "und"]), text))
    return docs + docs[-20:]


def rows(frame):
    assert frame.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    return sorted(map(tuple, frame.collect()))


@pytest.mark.parametrize(("max_words", "least", "top"), [(3, 10, 2000), (2, 3, 7), (5, 4, 300)])
def test_phrases_equal_counting_all(spark, monkeypatch, max_words, least, top):
    for name, value in [("CHUNK_BYTES", 3000), ("SENT_PHRASES", 50), ("COUNTED_WORDS", 900), ("KNOWN_WORDS", 500)]:
        monkeypatch.setattr(phrases, name, value)
    docs = made_up(300)
    frame = spark.createDataFrame(docs, DOC).selectExpr("*", "1 as a", "'x' as phrase", "2 as n").repartition(3)
    found = phrases.collocations(frame, max_words=max_words, least=least, top=top)
    assert rows(found) == sorted(brute_force(docs, max_words, least, top=top))


def test_phrases_of_many_words_keep_apart():
    words = phrases.np.array([1, 2, 3, 4, 5, 0, 1, 2, 3, 4, 6, 0, 1, 2, 3, 4, 5])
    names = [b"."] + [b"%d" % i for i in range(1, 1 << 20)]
    found, times = phrases._phrases(words, 5, names)
    assert dict(zip(found, times.tolist(), strict=True)) == {b"1 2 3 4 5": 2, b"1 2 3 4 6": 1}


def test_large_counts_stay_exact(spark):
    big = 3_000_000_019
    counts = [("en", "a", 1, big), ("en", "b", 1, big + 4), ("en", "a b", 2, big - 6)]
    frame = spark.createDataFrame(counts, "lang string, phrase string, n_words int, a long")
    expected = 1_000_000 * (big - 6) ** 2 // (big * (big + 4))
    assert [r.score for r in phrases.scored(frame).collect()] == [expected]


def test_no_documents_give_no_rows(spark):
    assert phrases.collocations(spark.createDataFrame([], DOC)).count() == 0


def test_job_equals_counting_all(spark, sf0001):
    docs = jobs.read(spark, sf0001, "documents").select("lang", "text").collect()
    assert rows(jobs.document_phrases(spark, sf0001)) == sorted(brute_force(docs))
