"""Sentence splitting of raw review text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A sentence ends at a maximal run of '.', '!' or '?' followed by ASCII white
# space (Java's \s: space, tab, LF, VT, FF, CR) or by the end of the text.
SENTENCE_END = r"[.!?]+(?:\s+|\z)"
_EDGE_SPACE = r"\A\s+|\s+\z"


def sentence_pieces(text: Column) -> Column:
    """The trimmed, non-blank sentences of ``text`` in order; possibly empty."""
    pieces = F.split(F.coalesce(text, F.lit("")), SENTENCE_END)
    trimmed = F.transform(pieces, lambda s: F.regexp_replace(s, _EDGE_SPACE, ""))
    return F.filter(trimmed, lambda s: s != F.lit(""))


def at_least_one(pieces: Column) -> Column:
    """``pieces``, or ``['']`` when it is empty.  ``pieces`` should be a
    column reference: it is read twice."""
    return F.when(F.size(pieces) == 0, F.array(F.lit(""))).otherwise(pieces)


def split_sentences(text: Column) -> Column:
    """The trimmed, non-blank sentences of ``text`` in order, as an array.

    A NULL or empty text, or one without a kept piece, gives ``['']`` so that
    every review has at least one sentence.
    """
    return at_least_one(sentence_pieces(text))
