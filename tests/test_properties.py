"""Property tests: Spark expressions against Python regular expressions."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quill.functions.sentences import split_sentences
from quill.functions.text import NORMALISATION_RULES, normalize_text

ALPHABET = list("0123456789 abcdmstwygklzoxABZ$.,!?'_[]^`-\t\n") + [
    "\x0b", "\xa0", "é", "İ", "ß", "日", "’",
]
PIECES = ["1999", "21st", "3yrs", "2wk", "5m", "4days", "10lb", "16gb", "$19.99", "1990s", "Mr. ", "... "]

text_strategy = st.lists(
    st.one_of(st.sampled_from(ALPHABET), st.sampled_from(PIECES)), min_size=0, max_size=40
).map("".join)


def python_normalize(text: str) -> str:
    out = text.replace("İ", "i").lower()
    for pattern, word in NORMALISATION_RULES:
        out = re.sub(pattern, word, out, flags=re.ASCII)
    return re.sub(r"\W", " ", out, flags=re.ASCII)


def python_sentences(text: str) -> list[str]:
    ws = " \t\n\x0b\x0c\r"
    pieces = [p.strip(ws) for p in re.split(r"[.!?]+(?:[ \t\n\x0b\x0c\r]+|\Z)", text)]
    kept = [p for p in pieces if p]
    return kept or [""]


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(text_strategy, min_size=1, max_size=200))
def test_normalisation_matches_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.n for r in df.select("i", normalize_text(F.col("t")).alias("n")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == python_normalize(t), repr(t)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(text_strategy, min_size=1, max_size=200))
def test_sentence_split_matches_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.s for r in df.select("i", split_sentences(F.col("t")).alias("s")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == python_sentences(t), repr(t)
