"""Phrases whose words belong together, mined relation by relation.

An occurrence relation holds the words of all texts in order, a break between any
two that don't follow each other in one piece.  Joining it with itself on piece and
neighbouring position gives the occurrences of the next longer phrases; counting
them by phrase tells the frequent ones, and only occurrences of these are written as
the relation for the next length.  As both sides are sorted alike, the join is one
pass along the words.

Frequent phrases are told by 64-bit keys and a filter of fixed size.  It lets every
frequent phrase pass and few others, whose occurrences are merely counted in
vain: the counts that are reported are made of the phrases themselves.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..settings import run_dir
from .words import mix

# Bits of the filter that tells which phrases can't be frequent, and how many stand together.
FILTER_BITS = 1 << 26
_PART = 1 << 19

# Text that is taken together, and words that a task counts before it sends the
# counts on, some phrases at a time.
CHUNK_BYTES = 1 << 20
COUNTED_WORDS = 1 << 22
SENT_PHRASES = 100_000
# Different words that a task remembers before it starts anew.
KNOWN_WORDS = 500_000
# Words of the corpus for each part in which the keys of longer phrases are summed up.
PART_WORDS = 1 << 21

# Groups in which phrases are ranked before each language's best are put together.
RANK_GROUPS = 64

BREAK = b"."
# Marks that end a piece become breaks; A-Z are lower-cased.
_PIECES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else BREAK[0] if chr(b) in ".,;:!?\n\v\f\r" else b for b in range(256)
)


class _Hashes(dict):
    """Words' hashes, equal to Spark's xxhash64; a break has 0."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        self[word] = value = 0 if word == BREAK else xxhash.xxh64_intdigest(word, 42) or 1
        return value


def _words(text: bytes) -> list[bytes]:
    """Lower-cased words and breaks."""
    return text.translate(_PIECES).replace(BREAK, b" . ").split()


def _joined(hashes: list[np.ndarray]) -> np.ndarray:
    """Keys of phrases, from the hashes of their first words, second words and so on."""
    total = hashes[0]
    for each in hashes[1:]:
        total = mix(total) + each
    return np.maximum(total, 1)


def _keys(words: list[bytes], size: int, hashes: _Hashes) -> np.ndarray:
    """A key for the ``size`` words from each place on; 0 if a break is among them."""
    each = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    n = max(0, len(words) - size + 1)
    parts = [each[i : i + n] for i in range(size)]
    return np.where(np.all(parts, axis=0), _joined(parts), 0)


def _short(keys: np.ndarray, parts: int) -> np.ndarray:
    """Keys cut to the number of their part and 32 more bits."""
    part = ((keys >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
    return (part << np.uint64(32)) | (keys & np.uint64(0xFFFFFFFF))


def _passing(keys: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Which keys a filter lets pass."""
    kept = np.ones(len(keys), bool)
    for shift in (0, 32):
        slots = ((keys >> np.uint64(shift)) & np.uint64(FILTER_BITS - 1)).astype(np.int64)
        kept &= (table[slots >> 3] >> (slots & 7)) & 1 == 1
    return kept


def _chunks(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
    """Language and text of some documents together, parted by breaks."""
    held: dict[str, list[bytes]] = defaultdict(list)
    size: Counter[str] = Counter()
    for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.large_binary()), strict=True):
        if data := text.as_py():
            held[lang].append(data)
            size[lang] += len(data)
            if size[lang] >= CHUNK_BYTES:
                yield lang, BREAK.join(held.pop(lang))
                del size[lang]
    for lang, texts in held.items():
        yield lang, BREAK.join(texts)


class _Numbers(dict):
    """Numbers of the words that a task meets, from 1 on; a break has 0."""

    def __init__(self) -> None:
        self.names = [BREAK]
        self[BREAK] = 0

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.names)
        self.names.append(word)
        return number


def _phrases(
    words: np.ndarray, size: int, names: list[bytes], passing: Callable | None = None
) -> tuple[list[bytes], np.ndarray]:
    """The different phrases of ``size`` words in numbered words, and how often each occurs.

    ``passing`` tells from the numbers of phrases' words which of them are wanted.
    """
    n = max(0, len(words) - size + 1)
    at = np.flatnonzero(np.all([words[i : n + i] for i in range(size)], axis=0))
    key, span = words[at], len(names)
    for i in range(1, size):
        if span * len(names) >= 1 << 63:
            key = np.unique(key, return_inverse=True)[1]
            span = len(key)
        key, span = key * len(names) + words[at + i], span * len(names)
    _, first, times = np.unique(key, return_index=True, return_counts=True)
    found = [words[at[first] + i] for i in range(size)]
    if passing is not None:
        kept = passing(found)
        found, times = [x[kept] for x in found], times[kept]
    parts = [map(names.__getitem__, x.tolist()) for x in found]
    return list(map(b" ".join, zip(*parts, strict=True))), times


def _counts(relation: DataFrame, sizes: Iterable[int], frequent: Broadcast | None = None, parts: int = 1) -> DataFrame:
    """How often each phrase of some lengths occurs: lang, phrase, n_words, a.

    Of the greatest length, only phrases that pass the filter ``frequent`` are counted.
    """
    sizes = tuple(sizes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, held, n = _Numbers(), defaultdict(list), 0

        def counted() -> Iterator[pa.RecordBatch]:
            passing = None
            if frequent is not None:
                hashes = np.fromiter(map(_Hashes().__getitem__, numbers.names), np.uint64, len(numbers.names))

                def passing(found: list[np.ndarray]) -> np.ndarray:
                    return _passing(mix(_short(_joined([hashes[x] for x in found]), parts)), frequent.value)

            for lang, texts in held.items():
                words = np.concatenate(texts)
                for size in sizes:
                    phrases, times = _phrases(words, size, numbers.names, passing if size == max(sizes) else None)
                    for i in range(0, len(phrases), SENT_PHRASES):
                        sent = phrases[i : i + SENT_PHRASES]
                        columns = [
                            pa.array([lang] * len(sent), pa.string()),
                            pa.array(sent, pa.string()),
                            pa.array([size] * len(sent), pa.int32()),
                            pa.array(times[i : i + SENT_PHRASES], pa.int64()),
                        ]
                        yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "n_words", "a"])

        for batch in batches:
            for lang, text in _chunks(batch):
                words = _words(text)
                held[lang].append(np.fromiter(map(numbers.__getitem__, [*words, BREAK]), np.int64, len(words) + 1))
                n += len(words)
                if n >= COUNTED_WORDS or len(numbers) >= KNOWN_WORDS:
                    yield from counted()
                    numbers, held, n = _Numbers(), defaultdict(list), 0
        yield from counted()

    # Tasks send each phrase about once, so nothing is left to sum up before the shuffle.
    found = relation.mapInArrow(count, "lang string, phrase string, n_words int, a long")
    return found.repartition("lang", "phrase").groupBy("lang", "phrase").agg(
        F.first("n_words").alias("n_words"), F.sum("a").alias("a")
    )


def _frequent_keys(relation: DataFrame, size: int, least: int, parts: int) -> DataFrame:
    """The keys of all phrases of a length that occur at least ``least`` times, in any language.

    Tasks send short keys, packed for each part.  Phrases that share one are counted
    together, so none that is frequent gets lost.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, held, n = _Hashes(), [], 0

        def counted() -> pa.RecordBatch:
            keys, times = np.unique(np.concatenate([np.zeros(0, np.uint64), *held]), return_counts=True)
            part, first = np.unique(keys >> np.uint64(32), return_index=True)
            spans = list(zip(first, np.append(first, len(keys))[1:], strict=True))
            packed = [[x[a:b].astype(np.uint32).tobytes() for a, b in spans] for x in (keys, times)]
            columns = [pa.array(part.astype(np.int64)), *(pa.array(x, pa.binary()) for x in packed)]
            return pa.RecordBatch.from_arrays(columns, ["part", "keys", "times"])

        for batch in batches:
            for _, text in _chunks(batch):
                keys = _keys(_words(text), size, hashes)
                held.append(_short(keys[keys != 0], parts))
                n += len(held[-1])
                if n >= COUNTED_WORDS:
                    yield counted()
                    held, n = [], 0
        yield counted()

    def summed(key: tuple[pa.Scalar, ...], sent: pa.Table) -> pa.Table:
        keys, times = (np.frombuffer(b"".join(sent[c].to_pylist()), np.uint32) for c in ("keys", "times"))
        keys, place = np.unique(keys, return_inverse=True)
        found = keys[np.bincount(place, times) >= least].astype(np.uint64)
        return pa.table({"key": pa.array(mix(found | np.uint64(key[0].as_py() << 32)).view(np.int64))})

    sent = relation.mapInArrow(count, "part long, keys binary, times binary")
    return sent.groupBy("part").applyInArrow(summed, "key long")


def _filter(keys: DataFrame) -> Broadcast:
    """The filter that the keys pass.  Its size doesn't depend on their number."""
    slots = F.array(*(F.shiftrightunsigned("key", s).bitwiseAND(F.lit(FILTER_BITS - 1)) for s in (0, 32)))
    used = keys.select(F.explode(slots).alias("slot"))
    taken = used.groupBy((F.col("slot") / 8).cast("int").alias("byte")).agg(
        F.bit_or(F.expr("shiftleft(1, cast(slot % 8 as int))")).alias("bits")
    )

    def joined(part: pa.Table) -> pa.Table:
        at = part["byte"].to_numpy()
        bits = np.zeros(_PART, np.uint8)
        bits[at % _PART] = part["bits"].to_numpy()
        return pa.table({"part": pa.array([at[0] // _PART], pa.int32()), "bits": pa.array([bits.tobytes()], pa.binary())})

    parts = taken.groupBy((F.col("byte") / _PART).cast("int")).applyInArrow(joined, "part int, bits binary")
    table = np.zeros((FILTER_BITS // 8 // _PART, _PART), np.uint8)
    for part, bits in parts.collect():
        table[part] = np.frombuffer(bits, np.uint8)
    return keys.sparkSession.sparkContext.broadcast(table.reshape(-1))


def _stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` from a new table in the shared folder, packed tightly."""
    path = run_dir(rows.sparkSession, name)
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.parquet(path)


def _occurrences(relation: DataFrame, size: int, frequent: Broadcast, parts: int) -> DataFrame:
    """The relation of all occurrences of phrases that pass the filter, as runs of words.

    In a run, any ``size`` neighbours are such a phrase.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, table = _Hashes(), frequent.value
        for batch in batches:
            for lang, text in _chunks(batch):
                words = _words(text)
                keys = _keys(words, size, hashes)
                kept = (keys != 0) & _passing(keys if size == 1 else mix(_short(keys, parts)), table)
                edges = np.flatnonzero(np.diff(np.concatenate([[0], kept, [0]]))).tolist()
                runs = [b" ".join(words[a : b + size - 1]) for a, b in zip(edges[::2], edges[1::2], strict=True)]
                columns = [pa.array([lang], pa.string()), pa.array([BREAK.join(runs)], pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "text"])

    return _stored(relation.mapInArrow(cut, "lang string, text string"), f"occurrences-{size}")


def _part(first: str, length: str) -> Column:
    return F.expr(f"array_join(slice(split(phrase, ' '), {first}, {length}), ' ')")


def scored(counts: DataFrame) -> DataFrame:
    """``counts`` of longer phrases with l, r and score, for the cut with the lowest score.

    Every part of a phrase must be among ``counts``.  Equal scores go to the shorter first part.
    """
    cuts = counts.where("n_words > 1").withColumn("k", F.explode(F.expr("sequence(1, n_words - 1)")))
    cuts = cuts.withColumn("first", _part("1", "k")).withColumn("rest", _part("k + 1", "n_words - k"))
    first = counts.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l"))
    rest = counts.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r"))
    joined = cuts.join(first, ["lang", "first"]).join(rest, ["lang", "rest"])
    # Products can pass 64 bits; 38 digits hold them for up to 10^16 words.
    a, left, right = (F.col(c).cast("decimal(16,0)") for c in ("a", "l", "r"))
    joined = joined.withColumn("over", a * a * F.lit(1_000_000).cast("decimal(7,0)")).withColumn("under", left * right)
    joined = joined.withColumn("score", F.expr("cast(over div under as long)"))
    lowest = F.min(F.struct("score", "k", "l", "r")).alias("cut")
    return joined.groupBy("lang", "phrase", "n_words", "a").agg(lowest).select("lang", "phrase", "n_words", "a", "cut.*")


def not_covered(phrases: DataFrame, counts: DataFrame, share: int) -> DataFrame:
    """Phrases that don't stand inside one of ``counts`` with at least ``share`` percent of their occurrences."""
    inside = counts.where("n_words > 2").withColumn("size", F.explode(F.expr("sequence(2, n_words - 1)")))
    inside = inside.withColumn("start", F.explode(F.expr("sequence(1, n_words - size + 1)")))
    covered = inside.select("lang", _part("start", "size").alias("phrase"), "a")
    covered = covered.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    joined = phrases.join(covered, ["lang", "phrase"], "left")
    return joined.where(F.coalesce(100 * F.col("longer") < share * F.col("a"), F.lit(True))).drop("longer")


def collocations(
    docs: DataFrame, max_words: int = 3, least: int = 10, share: int = 50, top: int = 2000
) -> DataFrame:
    """The best phrases of two to ``max_words`` words in each ``lang`` of the documents' ``text``.

    Returns lang, rank, phrase, a, l, r, n and score.  A phrase occurs a times, ``least``
    at least, within pieces of text that punctuation and line ends part.  Cut in
    two, its parts occur l and r times; the score is a million times a * a / (l * r),
    rounded down, of the cut where it is lowest.  n counts all words of the language.

    A phrase is left out if a longer one has it in at least ``share`` percent of its
    occurrences.  Null texts are empty, a null language is ``und``, repeated rows count
    each, and other columns are left out.
    """
    relation = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    words = _stored(_counts(relation, [1]), "words")
    totals = words.groupBy("lang").agg(F.sum("a").alias("n"))
    parts = 1 + (totals.agg(F.sum("n")).first()[0] or 0) // PART_WORDS
    found = [words.where(F.col("a") >= least)]
    keys = found[0].select(F.xxhash64("phrase").alias("key"))
    for size in range(2, max_words + 1):
        relation = _occurrences(relation, size - 1, _filter(keys), parts)
        keys = _frequent_keys(relation, size, least, parts)
        if size == max_words:
            sizes = range(max(2, size - 1), size + 1)
            found.append(_counts(relation, sizes, _filter(keys), parts).where(F.col("a") >= least))
        elif size > 2:
            found.append(_counts(relation, [size - 1]).where(F.col("a") >= least))
    counts = _stored(reduce(DataFrame.unionAll, found), "frequent-phrases")
    kept = not_covered(scored(counts), counts, share)

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    group = F.pmod(F.xxhash64("phrase"), F.lit(RANK_GROUPS))
    kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang", group).orderBy(*order)))
    best = kept.where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    ranked = best.where(F.col("rank") <= top).join(totals, "lang")
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
