"""Language identification with bit-sliced Bloom filters of n-grams.

Each position of the filter holds a bitmask with a bit for every language, so
the filters of all languages are probed at once: the positions of an n-gram,
and-ed together, give all languages that contain it.  For every text the masks
are counted per language, the count that a language gets by false positives
alone is taken off, and the largest count decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import words

UNDETERMINED = "und"
POSITIONS = 1 << 20
HASHES = 3
MASK_BITS = 63
# An n-gram belongs to a language if it has at least this share of the
# language's n-grams (so a filter holds at most 1 / LEAST_SHARE of them) ...
LEAST_SHARE = 1e-5
# ... and this part of the share that it has where it is most common.  That
# keeps out n-grams of passages in other languages.
LEAST_PART = 0.2

# N-grams that a task counts before it sums them up.
_PENDING = 1 << 21


def ngrams(part: words.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Every n-gram of a text, as a number, and its text's position in the part.

    An n-gram is two neighbouring letters' bytes with the byte on either side,
    taken once for each character that it can begin with; everything that isn't
    a letter counts as a space.
    """
    data = np.concatenate([[32], part.lower, [32]]).astype(np.uint8)
    letter = ((data >= 97) & (data <= 122)) | (data >= 128)
    data[~letter] = 32
    begins = (data & 0xC0) != 0x80
    at = np.flatnonzero(letter[1:-2] & begins[1:-2] & letter[2:-1]) + 1
    docs = np.searchsorted(part.bounds, at - 1, side="right") - 1
    inside = at < part.bounds[docs + 1]  # the second letter is of the same text
    at, docs = at[inside], docs[inside]
    before = np.where(at - 1 == part.bounds[docs], 32, data[at - 1])
    after = np.where(at + 1 == part.bounds[docs + 1], 32, data[at + 2])
    code = before.astype(np.int64)
    for byte in (data[at], data[at + 1], after):
        code = (code << 8) | byte
    return code, docs


def positions(codes: np.ndarray) -> list[np.ndarray]:
    """The filter positions of each n-gram, one array for each hash function."""
    hashes = words.mix(codes.astype(np.uint64) + np.uint64(1))
    return [((hashes >> np.uint64(21 * i)) % np.uint64(POSITIONS)).astype(np.int64) for i in range(HASHES)]


@dataclass(frozen=True)
class Model:
    """Languages by size of their training text, and their filters in slices.

    ``slices[s][p]`` is the mask of position ``p`` for languages ``63 * s`` and on.
    """

    languages: tuple[str, ...]
    slices: np.ndarray

    def false_positives(self) -> np.ndarray:
        """How likely each language's filter contains an n-gram by chance."""
        filled = [
            ((self.slices[i // MASK_BITS] >> (i % MASK_BITS)) & 1).mean() for i in range(len(self.languages))
        ]
        return np.array(filled) ** HASHES


def _counts(docs: DataFrame) -> DataFrame:
    """How often each n-gram occurs in the texts of each language."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names: dict[str, int] = {}
        pending: list[tuple[np.ndarray, np.ndarray]] = []
        size = 0

        def summed() -> tuple[np.ndarray, np.ndarray]:
            keys, place = np.unique(np.concatenate([k for k, _ in pending]), return_inverse=True)
            return keys, np.bincount(place, np.concatenate([n for _, n in pending])).astype(np.int64)

        def rows() -> pa.RecordBatch:
            keys, counts = summed()
            langs = pa.array(list(names)).take(pa.array(keys >> 32))
            return pa.RecordBatch.from_arrays(
                [langs, pa.array(keys & 0xFFFFFFFF), pa.array(counts)], ["lang", "code", "n"]
            )

        for batch in batches:
            own = np.array([names.setdefault(x, len(names)) for x in batch["lang"].to_pylist()], np.int64)
            for part in words.texts(batch["text"]):
                codes, owners = ngrams(part)
                pending.append(np.unique((own[part.first + owners] << 32) | codes, return_counts=True))
                size += len(pending[-1][0])
                if size > _PENDING:
                    pending[:] = [summed()]
                    size = len(pending[0][0])
                    if size > _PENDING // 2:
                        yield rows()
                        pending.clear()
                        size = 0
        if pending:
            yield rows()

    counted = docs.select("lang", "text").mapInArrow(apply, "lang string, code bigint, n bigint")
    return counted.groupBy("lang", "code").agg(F.sum("n").alias("n"))


def train(docs: DataFrame) -> Model:
    """Filters learnt from all rows of ``docs`` that have a ``lang`` and a ``text``.

    The filters have a fixed size for each 63 languages; only they and the
    languages' totals reach the driver.
    """
    counts = _counts(docs.where("lang is not null and text is not null")).checkpoint()
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total")).orderBy(F.desc("total"), "lang").collect()
    languages = tuple(r.lang for r in totals)
    slices = np.zeros((-(-len(languages) // MASK_BITS), POSITIONS), np.int64)
    if not languages:
        return Model(languages, slices)
    known = docs.sparkSession.createDataFrame(
        [(r.lang, i, r.total) for i, r in enumerate(totals)], "lang string, i int, total long"
    )
    shares = counts.join(F.broadcast(known), "lang").withColumn("share", F.col("n") / F.col("total"))
    most = shares.groupBy("code").agg(
        F.max("share").alias("most"), F.collect_list(F.struct("i", "share")).alias("of")
    )
    kept = most.select("code", "most", F.inline("of")).where(
        (F.col("share") >= LEAST_SHARE) & (F.col("share") >= LEAST_PART * F.col("most"))
    )

    def place(codes: pa.Array) -> pa.Array:
        return pa.array(list(np.stack(positions(codes.to_numpy()), 1)), pa.list_(pa.int64()))

    placed = kept.select("i", F.explode(F.arrow_udf(place, "array<bigint>")("code")).alias("position"))
    bit = F.expr(f"shiftleft(1L, i % {MASK_BITS})")
    slice_of = F.floor(F.col("i") / MASK_BITS).alias("slice")
    masks = placed.groupBy(slice_of, "position").agg(F.bit_or(bit).alias("mask")).toArrow()
    slices[masks["slice"].to_numpy(), masks["position"].to_numpy()] = masks["mask"].to_numpy()
    return Model(languages, slices)


def _has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def identify(text: Column | str, model: Model, docs: DataFrame) -> Column:
    """A struct of ``lang`` and ``score`` (0 to 1) for a whole text.

    The score is the language's part of all corrected counts.  A text that is
    null or has no letter is ``und`` with score 0, as is every text if no language
    was learnt.  A text whose n-grams are all unknown gets the language with the
    most training text, and score 0.
    """
    sent = docs.sparkSession.sparkContext.broadcast((model, model.false_positives()))

    def apply(column: pa.Array) -> pa.Array:
        model, chance = sent.value
        best, scores = np.zeros(len(column), np.int64), np.zeros(len(column))
        if not model.languages:
            best[:] = -1
        for part in words.texts(column) if model.languages else ():
            codes, owners = ngrams(part)
            at = positions(codes)
            total = np.bincount(owners, minlength=len(part))
            counts = np.empty((len(model.languages), len(part)))
            for s, masks in enumerate(model.slices):
                found = masks[at[0]] & masks[at[1]] & masks[at[2]]
                for i in range(s * MASK_BITS, min((s + 1) * MASK_BITS, len(model.languages))):
                    hits = np.bincount(owners, (found >> (i % MASK_BITS)) & 1, minlength=len(part))
                    counts[i] = np.maximum(0, hits - total * chance[i]) / max(1 - chance[i], 1e-9)
            span = slice(part.first, part.first + len(part))
            best[span] = counts.argmax(0)
            scores[span] = counts.max(0) / np.maximum(counts.sum(0), 1e-9)
            # Bytes beyond ASCII can be letters or not: without a letter of ASCII, look closer.
            ascii_letters = np.append(0, np.cumsum((part.lower >= 97) & (part.lower <= 122)))[part.bounds]
            for i in np.flatnonzero(np.diff(ascii_letters) == 0) + part.first:
                if not _has_letter(column[int(i)].as_py()):
                    best[i], scores[i] = -1, 0
        names = pa.array([*model.languages, UNDETERMINED])
        chosen = names.take(pa.array(np.where(best < 0, len(model.languages), best)))
        return pa.StructArray.from_arrays([chosen, pa.array(scores)], ["lang", "score"])

    return F.arrow_udf(apply, "struct<lang: string, score: double>")(text)
