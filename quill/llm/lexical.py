"""Ranked lexical search: the best documents for each of a set of query texts.

One pass over the documents counts the queries' terms.  Then the documents are
searched in segments.  For a query, each term's documents are a bitmap, and the
bitmaps together give every document the mask of the terms that it has.  Documents
with the same mask have the same highest possible score, so whole masks are taken
in descending order of it, and no more once the results can't change.

Scores are integers: a term's weight falls with the number of documents that hold
it, and its occurrences count less the more there are and the longer the document is.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..settings import run_dir

# Query texts of about so many characters are searched for in one pass.
QUERY_TEXT = 8_000_000
# Documents whose masks are made together.
SEGMENT = 1 << 14
# Share of a document's length, in hundredths, in what dampens its occurrences.
LENGTH_SHARE = 90

# Terms are runs of ASCII letters, digits and all other characters; only A-Z are lower-cased.
_TERMS = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)
)


def terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text, in order, repeats included."""
    return text.translate(_TERMS).split()


def term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document with a term: doc_id, n_terms, and the number and count of each term of ``vocabulary``."""
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = sent.value.get
        for batch in batches:
            ids, lengths, bounds, found, times = [], [], [0], [], []
            for doc_id, text in zip(batch.column(0), batch.column(1).cast(pa.large_binary()), strict=True):
                words = terms(text.as_py() or b"")
                if words:
                    counts = Counter(map(number, words))
                    counts.pop(None, None)
                    ids.append(doc_id.as_py())
                    lengths.append(len(words))
                    found.extend(counts.keys())
                    times.extend(counts.values())
                    bounds.append(len(found))
            columns = [
                pa.array(ids, pa.int64()),
                pa.array(lengths, pa.int64()),
                pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(found, pa.int32())),
                pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(times, pa.int32())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_terms", "terms", "counts"])

    schema = "doc_id long, n_terms long, terms array<int>, counts array<int>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, schema)


class Segment:
    """Some documents' occurrences of the queries' terms, sorted by term."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray, n_docs: int, n_terms: int) -> None:
        self.doc_ids = batch.column(0).to_numpy()
        lists, counts = batch.column(2), batch.column(3)
        term = lists.flatten().to_numpy()
        sizes = lists.value_lengths().to_numpy()
        doc = np.repeat(np.arange(len(sizes)), sizes)
        times = counts.flatten().to_numpy().astype(np.int64)
        length = 100 - LENGTH_SHARE + LENGTH_SHARE * batch.column(1).to_numpy() * n_docs // n_terms
        order = np.argsort(term, kind="stable")
        term, times, self.doc = term[order], times[order], doc[order]
        self.value = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * length[self.doc]))
        self.present, starts = np.unique(term, return_index=True)
        self.starts = np.append(starts, len(term))
        self.highest = np.maximum.reduceat(self.value, starts) if len(term) else self.value

    def masks(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Documents with any of some terms, sorted by their mask; where each mask begins; its highest score."""
        bitmaps = np.zeros((len(slots), len(self.doc_ids)), bool)
        for row, slot in zip(bitmaps, slots, strict=True):
            row[self.doc[self.starts[slot] : self.starts[slot + 1]]] = True
        docs = np.flatnonzero(bitmaps.any(axis=0))
        # Every document's bits as whole 64-bit words.
        packed = np.packbits(bitmaps[:, docs], axis=0)
        words = np.zeros((len(docs), -(-len(packed) // 8) * 8), np.uint8)
        words[:, : len(packed)] = packed.T
        words = words.view(np.uint64)
        order = np.lexsort(words.T)
        words, docs = words[order], docs[order]
        first = np.flatnonzero(np.append(True, (words[1:] != words[:-1]).any(axis=1)))
        highest = self.highest[slots] @ bitmaps[:, docs[first]]
        return docs, np.append(first, len(docs)), highest

    def scores(self, slots: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """The scores of some documents for some terms."""
        total = np.zeros(len(docs), np.int64)
        for slot in slots:
            span = slice(self.starts[slot], self.starts[slot + 1])
            holders = self.doc[span]
            at = np.minimum(np.searchsorted(holders, docs), len(holders) - 1)
            total += np.where(holders[at] == docs, self.value[span][at], 0)
        return total

    def search(self, query: np.ndarray, k: int, best: list[tuple[int, int]]) -> None:
        """Put this segment's documents among the ``best`` so far: a heap of (score, -doc_id)."""
        slots = np.flatnonzero(np.isin(self.present, query) & (self.highest > 0))
        if not len(slots):
            return
        docs, bounds, highest = self.masks(slots)
        order = np.argsort(-highest, kind="stable")
        at, step = 0, 1
        while at < len(order) and (len(best) < k or highest[order[at]] >= best[0][0]):
            # An equal score can still win by its smaller id.
            chosen = np.concatenate([docs[bounds[g] : bounds[g + 1]] for g in order[at : at + step]])
            for found in zip(self.scores(slots, chosen).tolist(), (-self.doc_ids[chosen]).tolist(), strict=True):
                if found[0] > 0:
                    if len(best) < k:
                        heapq.heappush(best, found)
                    elif found > best[0]:
                        heapq.heapreplace(best, found)
            at, step = at + step, 2 * step


def _search(docs: DataFrame, items: dict[int | None, list[bytes]], k: int) -> DataFrame:
    """Each task's best documents for every item: item_id, doc_id, score."""
    spark = docs.sparkSession
    vocabulary = {t: i for i, t in enumerate(sorted({t for ts in items.values() for t in ts}))}
    staged = run_dir(spark, "term-counts")
    term_counts(docs, vocabulary).write.parquet(staged)
    counted = spark.read.parquet(staged)
    n_docs, n_terms = counted.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(1))).first()
    # One row for each term of the queries.
    holders = counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
    weights = np.zeros(len(vocabulary), np.int64)
    for term, df in holders:
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    queries = [(i, np.array(sorted({vocabulary[t] for t in ts}), np.int32)) for i, ts in items.items()]
    sent = spark.sparkContext.broadcast((queries, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = sent.value
        best: list[list[tuple[int, int]]] = [[] for _ in queries]
        for batch in batches:
            for start in range(0, len(batch), SEGMENT):
                segment = Segment(batch.slice(start, SEGMENT), weights, n_docs, n_terms)
                for (_, query), found in zip(queries, best, strict=True):
                    segment.search(query, k, found)
        rows = [(i, -d, s) for (i, _), found in zip(queries, best, strict=True) for s, d in found]
        columns = [pa.array(c, pa.int64()) for c in (zip(*rows, strict=True) if rows else ([], [], []))]
        yield pa.RecordBatch.from_arrays(columns, ["item_id", "doc_id", "score"])

    named = counted.where("doc_id is not null")
    return named.mapInArrow(search, "item_id long, doc_id long, score long")


def top_documents(docs: DataFrame, items: DataFrame, k: int = 10, query_text: int = QUERY_TEXT) -> DataFrame:
    """The ``k`` best of all ``docs`` for each item: item_id, rank, doc_id, score.

    Documents have ``doc_id`` and ``text``, items ``item_id`` and ``text``; other columns are
    left out.  Only scores above 0 count, and equal scores go by ascending doc_id.  An
    item without terms, as of a null or empty text, has no rows.  Item rows with
    the same id are one item with the terms of all.  Repeated documents are ranked
    each; those without an id count in the statistics but aren't ranked.

    Items are searched for in blocks, each with one pass over the documents, so
    only about ``query_text`` characters of them are in memory at a time.
    """
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text")
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // query_text
    found = []
    for block in range(blocks):
        block_terms: dict[int | None, list[bytes]] = {}
        for item_id, text in items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():
            block_terms.setdefault(item_id, []).extend(terms((text or "").encode()))
        found.append(_search(docs, block_terms, k))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.unionAll, found).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
