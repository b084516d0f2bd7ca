"""Column expressions on small hand-made rows."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from quill.functions.sentences import split_sentences
from quill.functions.sentiment import extreme_polarity
from quill.functions.text import NORMALISATION_RULES, normalize_text, tokenize
from quill.functions.votes import helpful_rate


def test_helpful_rate(spark):
    df = spark.createDataFrame(
        [([3, 4],), ([0, 0],), ([2, 0],), ([5, 4],), ([1],), (None,), ([1, 2, 9],)],
        "helpful array<bigint>",
    )
    got = [r[0] for r in df.select(helpful_rate(F.col("helpful"))).collect()]
    assert got == [0.75, 0.0, 0.0, 1.25, None, None, 0.5]


NORMALISATION = [
    ("Paid $20!", "paid moneyplaceholder "),
    ("$19.99", "moneyplaceholder numberplaceholder"),
    ("$5off", "moneyplaceholderoff"),
    ("21st", "orderplaceholder"),
    ("1999 2009", "yearplaceholder numberplaceholder"),
    ("1990s", "decadeplaceholder"),
    ("3yrs 2wk 5m 3D", "yearcountplaceholder weekcountplaceholder monthscountplaceholder dayscountplaceholder"),
    ("10lb 10lbs 5lbs", "weightplaceholder 10lbs othercountsplaceholder"),
    ("4gb 16gb", "othercountsplaceholder 16gb"),
    ("2x4", "othercountsplaceholder4"),
    ("[5]", " othercountsplaceholder"),
    ("3 years", "numberplaceholder years"),
    ("1,500", "numberplaceholder numberplaceholder"),
    ("Don't", "don t"),
    ("café5", "caf numberplaceholder"),
    ("a__b", "a__b"),
    ("", ""),
    (None, ""),
    ("İstanbul", "istanbul"),
    ("a b", "a b"),
]


@pytest.mark.parametrize("text,want", NORMALISATION)
def test_normalize_text(spark, text, want):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(normalize_text(F.col("t"))).first()[0] == want


def test_rules_look_for_their_first_character_first():
    """A look-around at the start would be tried at every place of a text."""
    assert not [pattern for pattern, _ in NORMALISATION_RULES if pattern.startswith("(?")]


def test_normalisation_equals_the_plain_rules(spark):
    """Invented texts of digits, units and signs, against the same rules in Python."""
    units = ["st|nd|rd|th", None, "s", "yr|yrs|year|years", "w|wk|wks|week|weeks", "m|month|months", "d|day|days"]
    units.append("t|ton|tons|lb|pound|pounds|kg|g|gram|grams|oz")
    plain = [r"\$[0-9]+", *(rf"\b[0-9]+(?:{u})\b" if u else r"\b1[0-9]{3}\b" for u in units), r"\b[0-9][A-z]+", r"\b[0-9]+\b"]
    rng = random.Random(2)
    pieces = [*"0123456789 $_.,-é\n", "1999", "12", *"|".join(u for u in units if u).split("|")]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(12))) for _ in range(3000)]

    def normal(text):
        for pattern, (_, word) in zip(plain, NORMALISATION_RULES, strict=True):
            text = re.sub(pattern, word, text, flags=re.ASCII)
        return re.sub(r"\W", " ", text, flags=re.ASCII)

    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", normalize_text(F.col("t"))).collect()
    assert [r[1] for r in rows] == [normal(r.t) for r in rows]


def test_tokenize_min_length(spark):
    df = spark.createDataFrame([("a bc d_e  fgh 1",)], "t string")
    r = df.select(tokenize(F.col("t"), 1).alias("one"), tokenize(F.col("t"), 2).alias("two")).first()
    assert r.one == ["a", "bc", "d_e", "fgh", "1"]
    assert r.two == ["bc", "d_e", "fgh"]


SENTENCES = [
    ("Terrible box. Very good. It is blue.", ["Terrible box", "Very good", "It is blue"]),
    ("Not good at $3.50!", ["Not good at $3.50"]),
    ("Mr. Smith came", ["Mr", "Smith came"]),
    ("a...b.  c?!\td", ["a...b", "c", "d"]),
    ("  padded  ", ["padded"]),
    ("end. next", ["end. next"]),
    ("...", [""]),
    ("", [""]),
    (None, [""]),
    ("one.\x0btwo", ["one", "two"]),
]


@pytest.mark.parametrize("text,want", SENTENCES)
def test_split_sentences(spark, text, want):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(split_sentences(F.col("t"))).first()[0] == want


EXTREMES = [
    ([0.5, -0.8], -0.8, -0.8),
    ([-0.8, 0.1], -0.8, 0.1),
    ([-0.8, 0.0], -0.8, 0.0),
    ([0.9, -1.0, 0.2], -1.0, 0.2),
    ([0.5, -0.5], 0.5, 0.5),
    ([-0.5, 0.5], -0.5, 0.5),
    ([0.000005], 0.0, 0.0),
    ([], 0.0, 0.0),
]


@pytest.mark.parametrize("values,documented,coded", EXTREMES)
def test_extreme_polarity(spark, values, documented, coded):
    df = spark.createDataFrame([(values,)], "p array<double>")
    r = df.select(
        extreme_polarity(F.col("p")).alias("d"), extreme_polarity(F.col("p"), compat=True).alias("c")
    ).first()
    assert r.d == pytest.approx(documented)
    assert r.c == pytest.approx(coded)


def test_number_rules_read_numbers_only(spark):
    df = spark.createDataFrame([("It cost $5, the 2nd ab12 3[4.",)], "t string").select(normalize_text(F.col("t")).alias("n"))
    assert df.first().n == "it cost moneyplaceholder  the orderplaceholder ab12 othercountsplaceholder4 "
    # No rule is applied to the lower-cased text itself.
    assert "regexp_replace(lower(" not in df._jdf.queryExecution().analyzed().toString()
