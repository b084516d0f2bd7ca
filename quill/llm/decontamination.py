"""Benchmark decontamination with spaced seeds.

A seed is a mask over neighbouring words: its ones are compared, its zeros are
free to differ.  The masked words of documents and benchmark texts are hashed
and joined on the hash, which finds passages even when some words were replaced.
Around every hit the two texts are laid side by side, and a passage counts if
enough of its words agree.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import words

# Together these masks hit every passage of WINDOW words of which a fifth was
# replaced, wherever the replacements are.
MASKS = ("1111101", "110010111", "1010110011", "11100010101")
WINDOW = 13
LEAST_AGREEMENT = 0.8

# Bits of the filter that tells which hashes can't be in the benchmark.
FILTER_BITS = 1 << 24
_PROBES = 3


def _words(part: words.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a chunk's words, and where each text's words begin and end."""
    starts, ends, kinds, docs = part.tokens()
    is_word = kinds == words.WORD
    bounds = np.searchsorted(docs[is_word], np.arange(len(part) + 1))
    return part.hashes(starts[is_word], ends[is_word]), bounds


def _seeds(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and position of every masked run of words inside one text."""
    found, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    text_end = np.repeat(bounds[1:], np.diff(bounds))
    for m, mask in enumerate(MASKS):
        n = len(hashes) - len(mask) + 1
        if n <= 0:
            continue
        total = np.full(n, m + 1, np.uint64)
        for i, used in enumerate(mask):
            if used == "1":
                total = total * np.uint64(0x100000001B3) + hashes[i : i + n]
        inside = np.arange(n) + len(mask) <= text_end[:n]
        found.append(words.mix(total[inside]))
        places.append(np.flatnonzero(inside))
    return np.concatenate(found), np.concatenate(places)


def _slots(seeds: np.ndarray) -> list[np.ndarray]:
    return [((seeds >> np.uint64(20 * i)) % np.uint64(FILTER_BITS)).astype(np.int64) for i in range(_PROBES)]


def _seeded(allowed: object = None) -> object:
    """An Arrow function: texts to their words and seeds, as far as the filter lets them."""

    def apply(column: pa.Array) -> pa.Array:
        kept, seeds, places, sizes = [], [], [], []
        for part in words.texts(column):
            hashes, bounds = _words(part)
            found, at = _seeds(hashes, bounds)
            if allowed is not None:
                table = allowed.value
                for i in range(_PROBES):
                    slots = _slots(found)[i]
                    passed = (table[slots >> 3] >> (slots & 7)) & 1 == 1
                    found, at = found[passed], at[passed]
            owner = np.searchsorted(bounds, at, side="right") - 1
            order = np.argsort(owner, kind="stable")
            found, at, owner = found[order], at[order], owner[order]
            ends = np.searchsorted(owner, np.arange(len(part) + 1))
            short = hashes.astype(np.uint32)
            for i in range(len(part)):
                own = slice(ends[i], ends[i + 1])
                some = ends[i + 1] > ends[i]
                kept.append(short[bounds[i] : bounds[i + 1]].tobytes() if some else b"")
            seeds.append(found.view(np.int64))
            places.append((at - bounds[owner]).astype(np.int32))
            sizes.append(np.diff(ends))
        offsets = np.concatenate([[0], np.cumsum(np.concatenate([np.zeros(0, int), *sizes]))]).astype(np.int32)
        entries = pa.StructArray.from_arrays(
            [
                pa.array(np.concatenate([np.zeros(0, np.int64), *seeds])),
                pa.array(np.concatenate([np.zeros(0, np.int32), *places])),
            ],
            ["seed", "at"],
        )
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.binary()), pa.ListArray.from_arrays(offsets, entries)], ["words", "seeds"]
        )

    return apply


_SEEDED = "struct<words: binary, seeds: array<struct<seed: bigint, at: int>>>"


def _best_passage(mine: np.ndarray, other: np.ndarray) -> tuple[int, int, int]:
    """The longest run in which enough words agree: start, length and agreeing words.

    Both texts have the same length here.  The run's length is zero if no run of
    WINDOW or more words agrees enough.
    """
    same = np.concatenate([[0], np.cumsum(mine == other)])
    n = len(mine)
    if same[-1] < LEAST_AGREEMENT * WINDOW:
        return 0, 0, 0
    # A run from i to j agrees enough if its end value isn't below its start value.
    value = same - LEAST_AGREEMENT * np.arange(n + 1)
    lowest = np.minimum.accumulate(value)
    best = (0, 0, 0)
    for end in range(WINDOW, n + 1):
        # lowest falls from left to right: the first place where it is low enough.
        start = int(np.searchsorted(-lowest, -(value[end] + 1e-9), side="left"))
        if end - start > best[1]:
            best = (start, end - start, int(same[end] - same[start]))
    return best


def _compare(mine: pa.Array, other: pa.Array) -> pa.Array:
    found = [
        _best_passage(np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32))
        for a, b in zip(mine.to_pylist(), other.to_pylist(), strict=True)
    ]
    columns = np.array(found, np.int32).reshape(-1, 3).T
    return pa.StructArray.from_arrays([pa.array(c) for c in columns], ["start", "length", "agreeing"])


def overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Passages that documents share with benchmark texts.

    Returns ``doc_id``, ``item_id``, ``first_word`` (from 0), ``n_words`` and ``agreeing``
    words for the longest passage of each document and benchmark text: at least
    13 words in a row, of which at least 80 % agree.  Words are runs of letters,
    digits and underscores, without regard to case.

    Null and short texts share nothing.  Repeated rows are reported once.  The
    benchmark can have any size: documents are first held against a filter of
    fixed size, and what passes is joined with the benchmark's seeds.
    """
    spark = docs.sparkSession
    items = benchmark.select("item_id", "text").distinct().withColumn("item", F.xxhash64("item_id", "text"))
    items = items.withColumn("found", F.arrow_udf(_seeded(), _SEEDED)("text"))
    items = items.select("item", "item_id", "found.*").checkpoint()
    index = items.select("item", F.inline("seeds")).withColumnRenamed("at", "item_at")

    def slots(column: pa.Array) -> pa.Array:
        seeds = column.to_numpy(zero_copy_only=False).view(np.uint64)
        return pa.array(list(np.stack(_slots(seeds), 1)), pa.list_(pa.int64()))

    used = index.select(F.explode(F.arrow_udf(slots, "array<bigint>")("seed")).alias("slot"))
    taken = used.groupBy((F.col("slot") / 8).cast("int").alias("byte")).agg(
        F.bit_or(F.expr("shiftleft(1, cast(slot % 8 as int))")).alias("bits")
    ).toArrow()
    table = np.zeros(FILTER_BITS // 8, np.uint8)
    table[taken["byte"].to_numpy()] = taken["bits"].to_numpy()

    allowed = spark.sparkContext.broadcast(table)
    found = docs.select("doc_id", "text").withColumn("found", F.arrow_udf(_seeded(allowed), _SEEDED)("text"))
    suspects = (
        found.where(F.size("found.seeds") > 0)
        .select(F.xxhash64("doc_id", "text").alias("row"), "doc_id", "found.*")
        .checkpoint()
    )
    hits = (
        suspects.select("row", F.inline("seeds"))
        .join(index, "seed")
        .select("row", "item", (F.col("at") - F.col("item_at")).alias("shift"))
        .distinct()
    )
    texts = suspects.select("row", "doc_id", F.col("words").alias("mine")).dropDuplicates(["row"])
    pairs = hits.join(texts, "row").join(items.select("item", "item_id", F.col("words").alias("other")), "item")

    def side(column: str, start: Column) -> Column:
        return F.substring(column, start * 4 + 1, F.col("common") * 4)

    shift, zero = F.col("shift"), F.lit(0)
    lengths = F.length("mine") / 4, F.length("other") / 4
    first = F.greatest(shift, zero)
    common = F.least(lengths[0], shift + lengths[1]).cast("int") - first
    pairs = pairs.withColumn("common", common).select(
        "doc_id", "item_id", first.alias("first"), side("mine", first).alias("mine"), side("other", first - shift).alias("other")
    )
    passage = F.arrow_udf(_compare, "struct<start: int, length: int, agreeing: int>")("mine", "other")
    agreed = pairs.select("doc_id", "item_id", "first", passage.alias("p")).where("p.length > 0")
    longest = F.max(F.struct("p.length", "p.agreeing", (-F.col("first") - F.col("p.start")).alias("back")))
    return (
        agreed.groupBy("doc_id", "item_id")
        .agg(longest.alias("p"))
        .select("doc_id", "item_id", (-F.col("p.back")).alias("first_word"), F.col("p.length").alias("n_words"), "p.agreeing")
    )
