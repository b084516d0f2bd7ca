"""Lexicon sentiment expressions.

A sentence is scored from its tokens (runs of ``[a-z0-9_']`` in the
lower-cased sentence).  A *hit* is a token with a polarity in the lexicon.
When the token just before a hit has an intensity, both scores are
multiplied by it and clamped to [-1, 1] and [0, 1].  Then, when the token
before the hit, or before that intensifier, is a negation ('no', 'not',
'never' or a word ending in "n't"), the polarity is multiplied by -0.5.  A
sentence scores the mean over its hits, or (0.0, 0.0) without any hit.

Everything here is built from Spark's higher-order array functions, so a
review is scored inside one row: no explode, no shuffle.  The lexicon is a
small, size-checked lookup embedded in the plan (see ``Lexicon``).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import lower_one_to_one

TOKEN_PATTERN = r"[a-z0-9_']+"
# Negation words; a token ending in "n't" negates too.
NEGATIONS = ["no", "not", "never"]
NEGATION_FACTOR = -0.5


@dataclass
class Lexicon:
    """A merged lexicon: one (polarity, subjectivity, intensity) per word.

    Its plan literals are built once and shared by every expression that
    uses them, so a plan holds one copy of the lexicon, not one per use.
    """

    entries: dict[str, tuple[float | None, float | None, float | None]]
    _columns: dict = field(default_factory=dict, repr=False, compare=False)

    def _cached(self, name: str, build) -> Column:
        if name not in self._columns:
            self._columns[name] = build()
        return self._columns[name]

    @property
    def hit_words(self) -> list[str]:
        return sorted(w for w, (p, _, _) in self.entries.items() if p is not None)

    @property
    def intensifiers(self) -> list[str]:
        return sorted(w for w, (_, _, i) in self.entries.items() if i is not None)

    def map_column(self) -> Column:
        """The lexicon as a map literal word -> struct(p, s, i)."""
        return self._cached("map", self._build_map)

    def _build_map(self) -> Column:
        words = sorted(self.entries)
        keys = F.array(*[F.lit(w) for w in words])
        values = F.array(
            *[
                F.struct(
                    _double(self.entries[w][0]).alias("p"),
                    _double(self.entries[w][1]).alias("s"),
                    _double(self.entries[w][2]).alias("i"),
                )
                for w in words
            ]
        )
        return F.map_from_arrays(keys, values)


def _double(value: float | None) -> Column:
    return F.lit(None).cast("double") if value is None else F.lit(float(value))


def sentence_tokens(sentence: Column) -> Column:
    return F.regexp_extract_all(lower_one_to_one(sentence), F.lit(TOKEN_PATTERN), 0)


def is_negation(token: Column) -> Column:
    return F.coalesce(token.isin(NEGATIONS) | token.endswith("n't"), F.lit(False))


def _clamp(x: Column, lo: float, hi: float) -> Column:
    return F.least(F.greatest(x, F.lit(lo)), F.lit(hi))


def score_tokens(tokens: Column, lexicon: Lexicon) -> Column:
    """struct(polarity, subjectivity) of one sentence given its token array.

    ``tokens`` must be a cheap reference (a column or a lambda variable): it
    is read several times per element.
    """
    lex = lexicon.map_column()
    hits = lexicon.hit_words
    intensifiers = lexicon.intensifiers

    def lookup(token: Column) -> Column:
        return F.try_element_at(lex, token)

    # Pass 1: for each hit, its lexicon entry, the intensity of the token
    # before it, and whether the two tokens before it are negations.  Only
    # tokens in the (hashed) hit set pay for a map lookup.
    def per_token(t: Column, i: Column) -> Column:
        prev = F.get(tokens, i - 1)
        prev_intensity = F.when(prev.isin(intensifiers), lookup(prev).getField("i"))
        return F.when(
            t.isin(hits),
            F.struct(
                lookup(t).alias("e"),
                prev_intensity.alias("k"),
                is_negation(prev).alias("n1"),
                is_negation(F.get(tokens, i - 2)).alias("n2"),
            ),
        )

    found = F.filter(F.transform(tokens, per_token), lambda x: x.isNotNull())

    # Pass 2: the adjusted scores of each hit.
    def adjust(x: Column) -> Column:
        k = x.getField("k")
        p0 = x.getField("e").getField("p")
        s0 = F.coalesce(x.getField("e").getField("s"), F.lit(0.0))
        p1 = F.when(k.isNotNull(), _clamp(p0 * k, -1.0, 1.0)).otherwise(p0)
        s1 = F.when(k.isNotNull(), _clamp(s0 * k, 0.0, 1.0)).otherwise(s0)
        negated = x.getField("n1") | (k.isNotNull() & x.getField("n2"))
        p2 = F.when(negated, p1 * F.lit(NEGATION_FACTOR)).otherwise(p1)
        return F.struct(p2.alias("p"), s1.alias("s"))

    scored = F.transform(found, adjust)
    return _mean_pair(scored)


def _mean_pair(scored: Column) -> Column:
    """The mean of each score, in one fold: ``scored`` is computed anew wherever it is named."""
    names = {"p": "polarity", "s": "subjectivity"}

    def add(acc: Column, x: Column) -> Column:
        return F.struct(*[(acc[k] + x[k]).alias(k) for k in names], (acc["n"] + 1).alias("n"))

    def mean(acc: Column) -> Column:
        return F.struct(*[F.when(acc["n"] == 0, 0.0).otherwise(acc[k] / acc["n"]).alias(v) for k, v in names.items()])

    start = F.struct(F.lit(0.0).alias("p"), F.lit(0.0).alias("s"), F.lit(0).alias("n"))
    return F.aggregate(scored, start, add, mean)


def extreme_polarity(polarities: Column, compat: bool = False, tol: float = 1e-5) -> Column:
    """Ordered fold giving the extreme sentence polarity.

    Start from 0.0 and take ``x`` when ``abs(x) - abs(acc) > tol`` (the
    largest magnitude; the earlier sentence wins a tie).  With
    ``compat=True`` the test is ``abs(x) - acc > tol``: the running value
    keeps its sign, so a negative value is replaced by the next sentence.
    """

    def step(acc: Column, x: Column) -> Column:
        running = acc if compat else F.abs(acc)
        return F.when(F.abs(x) - running > F.lit(tol), x).otherwise(acc)

    return F.aggregate(polarities, F.lit(0.0), step)


def array_mean(values: Column) -> Column:
    """Unweighted mean of a non-empty double array, summed in order."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x) / F.size(values)
