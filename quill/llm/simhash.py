"""SimHash near-duplicates, found by a generalised pigeonhole search.

Two fingerprints that differ in at most ``r`` bits differ in at most ``t_i`` bits in
some partition ``i`` of the bits, whenever the ``t_i + 1`` add up to ``r + 1``.  So
partitions need neither equal sizes nor equal thresholds.  Bits that vary
together are grouped into one partition, and dynamic programming gives out the
thresholds so that the estimated work is smallest.  Every fingerprint then
probes the values within ``t_i`` bits of its own, and each candidate is verified
on all 64 bits.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import components

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
_SEED = 42

# Numbers of partitions to choose from.
PARTITIONS = (2, 3, 4)
# Work of comparing one candidate, as a share of that of one probe (which is
# written, sorted and read again).
CANDIDATE_COST = 0.02
# Fingerprints of a batch are compared with their successors at these distances
# to see how often partitions agree.
_SHIFTS = range(1, 33)


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a whole text.

    Words are separated by ASCII white space; A-Z count as a-z.  A shorter text
    is one shingle, and a text without words has the fingerprint zero.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    size = min(shingle_words, len(found))
    shingles = map(b" ".join, zip(*(found[i:] for i in range(size)), strict=False))
    total = len(found) - size + 1
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=_SEED), shingles), np.uint64, total)
    ones = np.zeros(BITS, np.int64)
    for part in range(0, total, 1 << 15):
        block = hashes[part : part + (1 << 15)].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1).sum(0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text as a signed 64-bit number."""

    def apply(column: pa.Array) -> pa.Array:
        found = (text_fingerprint(t.as_py(), shingle_words) for t in column)
        return pa.array(np.fromiter(found, np.uint64, len(column)).view(np.int64))

    return F.arrow_udf(apply, "bigint")(text)


def _bit_table(prints: np.ndarray) -> np.ndarray:
    """One row of 0/1 per fingerprint; column ``i`` is the bit of value ``2**i``."""
    return np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def _gathered(prints: DataFrame, measure: object, size: int) -> np.ndarray:
    """The sum over all batches of a measure of fixed ``size``."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            total += measure(batch["fingerprint"].to_numpy().copy())
        yield pa.RecordBatch.from_arrays([pa.array(range(size)), pa.array(total)], ["i", "n"])

    rows = prints.select("fingerprint").mapInArrow(apply, "i bigint, n double")
    found = np.zeros(size)
    for i, n in rows.groupBy("i").agg(F.sum("n")).collect():
        found[i] = n
    return found


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and how strongly each two bits are correlated."""

    def measure(block: np.ndarray) -> np.ndarray:
        bits = _bit_table(block).astype(np.float64)
        return np.append((bits.T @ bits).ravel(), len(block))

    found = _gathered(prints, measure, BITS * BITS + 1)
    n, both = found[-1], found[:-1].reshape(BITS, BITS)
    share = np.diag(both) / max(n, 1)
    covariance = both / max(n, 1) - np.outer(share, share)
    spread = np.sqrt(np.outer(np.diag(covariance), np.diag(covariance)))
    return int(n), np.abs(np.divide(covariance, spread, out=np.zeros_like(both), where=spread > 1e-12))


def correlated_partitions(correlation: np.ndarray, count: int) -> list[list[int]]:
    """The bits in ``count`` groups of nearly equal size, correlated bits together.

    A group starts with the bit that is most correlated with the bits left, and
    takes the bit most correlated with its members until it is full.
    """
    left, groups = set(range(BITS)), []
    for g in range(count):
        size = BITS // count + (g < BITS % count)
        first = max(left, key=lambda b: (sum(correlation[b, list(left)]), -b))
        group = [first]
        left.remove(first)
        while len(group) < size:
            best = max(left, key=lambda b: (sum(correlation[b, group]), -b))
            group.append(best)
            left.remove(best)
        groups.append(sorted(group))
    return groups


def allocate(costs: list[list[float]]) -> tuple[float, list[int]]:
    """Thresholds with the least total cost, by dynamic programming.

    ``costs[i][u]`` is the cost of giving ``u`` units to partition ``i``: a threshold of
    ``u - 1``, where -1 means that the partition isn't probed.  All units, one less
    than the length of a list, are given out.
    """
    units = len(costs[0]) - 1
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for own in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for more in range(units - used + 1):
                new = (cost + own[more], [*chosen, more - 1])
                if used + more not in step or new < step[used + more]:
                    step[used + more] = new
        best = step
    return best[units]


def plan(prints: DataFrame, distance: int = MAX_DISTANCE) -> list[tuple[list[int], int]]:
    """Partitions of the bits with their thresholds, cheapest by estimate.

    Estimates rest on all fingerprints: each is compared with some others, to see
    how many pairs agree up to a threshold in each partition.  The plan decides
    only how much work the search takes, never what it finds.
    """
    n, correlation = bit_statistics(prints)
    options = [correlated_partitions(correlation, count) for count in PARTITIONS]
    masks = [_mask(group) for groups in options for group in groups]
    width = distance + 1

    def measure(block: np.ndarray) -> np.ndarray:
        block, found = block.view(np.uint64), np.zeros(len(masks) * width + 1)
        for shift in _SHIFTS:
            differ = block[shift:] ^ block[:-shift]
            found[-1] += len(differ)
            for i, mask in enumerate(masks):
                apart = np.bitwise_count(differ & np.uint64(mask))
                found[i * width : (i + 1) * width] += np.bincount(apart, minlength=width)[:width]
        return found

    found = _gathered(prints, measure, len(masks) * width + 1)
    agree = np.cumsum(found[:-1].reshape(-1, width), axis=1) / max(found[-1], 1)
    plans, at = [], 0
    for groups in options:
        costs = []
        for group in groups:
            probes = np.cumsum([math.comb(len(group), k) for k in range(width)])
            chance = np.maximum(agree[at], probes / 2.0 ** len(group))
            costs.append([0.0, *(n * (1 + probes) + CANDIDATE_COST * chance * n * n)])
            at += 1
        cost, thresholds = allocate(costs)
        plans.append((cost, [(g, t) for g, t in zip(groups, thresholds, strict=True) if t >= 0]))
    return min(plans)[1]


def _mask(bits: Iterable[int]) -> int:
    return sum(1 << b for b in bits)


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >= 1 << (BITS - 1) else x


def close_pairs(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs ``a < b`` of distinct fingerprints that differ in up to ``distance`` bits.

    ``prints`` holds distinct values in ``fingerprint``.  A pair can occur more than
    once.  Partitions with a hot value are split by adaptive skew joins.
    """
    parts = plan(prints, distance)
    if not parts:
        parts = [(list(range(BITS)), distance)]

    def own(i: int) -> Column:
        return F.col("fingerprint").bitwiseAND(F.lit(_signed(_mask(parts[i][0]))))

    def entry(i: int, value: Column) -> Column:
        return F.struct(F.lit(i).alias("part"), value.alias("value"))

    def near(i: int) -> Column:
        bits, threshold = parts[i]
        flips = [_signed(_mask(c)) for k in range(threshold + 1) for c in combinations(bits, k)]
        return F.transform(F.array(*map(F.lit, flips)), lambda x: entry(i, own(i).bitwiseXOR(x)))

    every = range(len(parts))
    keys = F.array(*[entry(i, own(i)) for i in every])
    probed = F.flatten(F.array(*map(near, every)))
    kept = prints.select(F.col("fingerprint").alias("a"), F.inline(keys))
    probes = prints.select(F.col("fingerprint").alias("b"), F.inline(probed))
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    same = (kept.part == probes.part) & (kept.value == probes.value)
    return kept.join(probes, same & (F.col("a") < F.col("b")) & (apart <= distance)).select("a", "b")


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE
) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row of ``docs``.

    Documents whose fingerprints differ in up to ``distance`` bits are linked;
    ``component_id`` is the smallest ``doc_id`` reachable over links, the document's
    own included.  Null and empty texts have the fingerprint zero and are linked
    like others.  Equal fingerprints are searched for only once, so copies make no
    extra work; repeated rows give repeated results.
    """
    prints = docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint")).checkpoint()
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).checkpoint()
    links = close_pairs(first, distance)
    firsts = [first.select(F.col("fingerprint").alias(x), F.col("first").alias(f"first_{x}")) for x in "ab"]
    links = links.distinct().join(firsts[0], "a").join(firsts[1], "b")
    found = components(links.select(F.col("first_a").alias("a"), F.col("first_b").alias("b")))
    groups = first.join(found, F.col("first") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "first").alias("component_id")
    )
    return prints.join(groups, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")
