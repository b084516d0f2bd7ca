"""Token ids of whole documents in bit-packed binary files.

Every id takes just the bits that the largest id of the vocabulary needs.  A file
holds documents in the order of their ids:

* blocks of ``BLOCK_IDS`` packed ids, the last one shorter;
* per document its id, whether it has one, and where its token ids begin in the file;
* the byte offset of each block;
* a trailer of ``_TRAILER``: the file's number, its documents, token ids and blocks,
  the bits of an id, and a mark.

A document's ids are found through the offsets, by unpacking only the blocks that
they touch.  All numbers are little-endian.  Spark's text writer puts the parts into
the file, so it can lie in any storage that Spark writes to, and a file of a lost
task never stays; that writer ends every part with one more byte, a line feed.
"""

from __future__ import annotations

import struct
from array import array
from collections.abc import Callable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .bpe import byte_characters

BLOCK_IDS = 1 << 16
# Characters of text that go into one file, about; readers take a file whole.
TEXT_PER_FILE = 32_000_000

_TRAILER = struct.Struct("<5q8s")
_MARK = b"quilltok"

# Encoded words after which a task forgets those not met since the last time.
CACHED_WORDS = 300_000
# Longest punctuation whose ids are kept.
LONGEST_END = 3
# Texts are encoded together up to about this many bytes; a longer one alone.
CHUNK_BYTES = 1 << 20
# Characters that can follow a word and never belong to it.
_PUNCTUATION = b".,;:!?*#$%&"
# The characters that stand for bytes in a byte-level vocabulary.
_SHOWN = {byte: char for char, byte in byte_characters().items()}
# Texts are encoded together up to about this many bytes; a longer one alone.
CHUNK_BYTES = 1 << 20
# Stands between words that are encoded together.
MARK = b"|"
SEPARATOR = b" | "
WORDS_TOGETHER = 200


def pack(ids: np.ndarray, width: int) -> bytes:
    """The lowest ``width`` bits of each id, one after the other, in whole groups of eight ids."""
    groups = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    groups.reshape(-1)[: len(ids)] = ids
    packed = np.zeros((len(groups), width), np.uint8)
    for i in range(8):
        first, shift = divmod(i * width, 8)
        value = groups[:, i] << np.uint64(shift)
        for byte in range((shift + width + 7) // 8):
            packed[:, first + byte] |= (value >> np.uint64(8 * byte)).astype(np.uint8)
    return packed.tobytes()


def unpack(data: bytes, count: int, width: int) -> np.ndarray:
    """The first ``count`` ids of packed ones."""
    groups = -(-count // 8)
    padded = bytes(data[: groups * width]) + bytes(8)
    ids = np.empty((groups, 8), np.uint32)
    for i in range(8):
        first, shift = divmod(i * width, 8)
        words = np.ndarray((groups,), "<u8", padded, first, (width,))
        ids[:, i] = (words >> np.uint64(shift)) & np.uint64((1 << width) - 1)
    return ids.reshape(-1)[:count]


class TokenFile:
    """One file's documents, and their token ids by position."""

    def __init__(self, data: bytes) -> None:
        self.data = data
        at = len(data) - 1 - _TRAILER.size
        self.number, documents, self.n_ids, blocks, self.width, mark = _TRAILER.unpack_from(data, at)
        if mark != _MARK:
            raise ValueError("not a token file")
        at -= 1 + 8 * blocks
        self.blocks = np.frombuffer(data, "<i8", blocks, at)
        at -= 1 + 17 * documents
        self.doc_ids = np.frombuffer(data, "<i8", documents, at)
        self.starts = np.append(np.frombuffer(data, "<i8", documents, at + 8 * documents), self.n_ids)
        self.has_id = np.frombuffer(data, bool, documents, at + 16 * documents)

    def block(self, i: int) -> np.ndarray:
        start = int(self.blocks[i])
        count = min(BLOCK_IDS, self.n_ids - i * BLOCK_IDS)
        return unpack(self.data[start : start + -(-count // 8) * self.width], count, self.width)

    def ids(self, start: int, end: int) -> np.ndarray:
        """The token ids at some positions of the file."""
        first = start // BLOCK_IDS
        parts = [self.block(i) for i in range(first, -(-end // BLOCK_IDS))] if end > start else []
        return np.concatenate([np.zeros(0, np.uint32), *parts])[start - first * BLOCK_IDS :][: end - start]

    def documents(self) -> Iterator[np.ndarray]:
        """The token ids of each document, in order, unpacking every block once."""
        i, held, at = 0, np.zeros(0, np.uint32), 0
        for start, end in pairwise(self.starts.tolist()):
            parts = [held[start - at :]]
            while i * BLOCK_IDS < end:
                parts.append(self.block(i))
                i += 1
            held, at = np.concatenate(parts), start
            yield held[: end - start]


class _Ends(dict):
    """Token ids of the punctuation after words."""

    def __init__(self, encode: Callable[[bytes], bytes]) -> None:
        self.encode = encode

    def __missing__(self, end: bytes) -> bytes:
        ids = self.encode(end)
        if len(end) <= LONGEST_END:
            self[end] = ids
        return ids


class Encoder:
    """Token ids of whole texts, equal to those of the tokenizers library.

    If the tokenizer drops white space and case, the ids of a text are those of its words one
    after the other.  Then the library encodes each word once and the ids are kept.
    Other tokenizers encode every text as a whole.
    """

    def __init__(self, tokenizer: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.width = max(1, max(self.tokenizer.get_vocab().values()).bit_length())
        self.ends = _Ends(lambda end: self._encode(end.decode()).tobytes())
        word = "abcdefghijklmnopqrstuvwxyzé"
        self.by_word = False
        if self.tokenizer.normalizer:
            ids = self._letters([word.encode()])[word.encode()] + self.ends[b"?!"]
            self.by_word = self._encode(f" \t {word}?! \n {word.upper()}?! ").tobytes() == ids + ids
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def _letters(self, words: list[bytes]) -> dict[bytes, bytes]:
        """The ids of those words that are letters only, straight from the tokenizer's model."""
        words = [w for w in words if w.isalpha() or w.decode().isalpha()]
        if not words:
            return {}
        plain = self.tokenizer.normalizer.normalize_str(b" ".join(words).decode())
        shown = plain.encode().decode("latin-1").translate(_SHOWN).split(_SHOWN[0x20])
        tokenize = self.tokenizer.model.tokenize
        return {
            word: array("I", [t.id for t in tokenize(text)]).tobytes()
            for word, text, normal in zip(words, shown, plain.split(" "), strict=True)
            # Lower case can part a letter from its mark.
            if normal.isalpha()
        }

    def _encode_words(self, words: list[bytes]) -> dict[bytes, bytes]:
        """The ids of each word; punctuation after letters is encoded apart."""
        cores = [w.rstrip(_PUNCTUATION) for w in words]
        letters = self._letters(list(set(cores)))
        coded = {}
        for word, core in zip(words, cores, strict=True):
            ids = letters.get(core)
            if ids is None:
                coded[word] = self._encode(word.decode()).tobytes()
            elif len(core) == len(word):
                coded[word] = ids
            else:
                coded[word] = ids + self.ends[word[len(core) :]]
        return coded

    def _learn(self, words: list[bytes]) -> None:
        """Put the ids of words among those that are known."""
        known, older = self.known, self.older
        new = []
        for word in words:
            ids = older.get(word)
            if ids is None:
                new.append(word)
            else:
                known[word] = ids
        known.update(self._encode_words(new))

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of some texts, each as unsigned 32-bit numbers."""
        if not self.by_word:
            return [self._encode(t.decode()).tobytes() for t in texts]
        split = [t.split() for t in texts]
        words = list(chain.from_iterable(split))
        ids = list(map(self.known.get, words))
        if None in ids:
            if len(self.known) > CACHED_WORDS:
                self.known, self.older = {}, self.known
            missing = [i for i, known in enumerate(ids) if known is None]
            self._learn(list({words[i] for i in missing}))
            for i in missing:
                ids[i] = self.known[words[i]]
        ends = np.cumsum([0, *map(len, split)]).tolist()
        return [b"".join(ids[a:b]) for a, b in pairwise(ends)]


class _Shared:
    """Builds the encoder once in each Python worker."""

    tokenizer: str | None = None
    encoder: Encoder | None = None

    @classmethod
    def get(cls, tokenizer: str) -> Encoder:
        if cls.tokenizer != tokenizer:
            cls.tokenizer, cls.encoder = tokenizer, Encoder(tokenizer)
        return cls.encoder


def _chunks(column: pa.Array) -> Iterator[list[bytes]]:
    """The texts of a column as UTF-8, some at a time; null texts are empty."""
    held, size = [], 0
    for text in column.cast(pa.large_binary()):
        data = text.as_py() or b""
        if held and size + len(data) > CHUNK_BYTES:
            yield held
            held, size = [], 0
        held.append(data)
        size += len(data)
    if held:
        yield held


def file_parts(documents: Iterator[tuple[int | None, bytes]], width: int, number: int) -> Iterator[bytes]:
    """The parts of one file, from each document's id and token ids; none without documents."""
    held, size, at, n_ids = [], 0, 0, 0
    doc_ids, starts, blocks = [], [], []
    for doc_id, ids in documents:
        doc_ids.append(doc_id)
        starts.append(n_ids)
        n_ids += len(ids) // 4
        held.append(ids)
        size += len(ids)
        if size >= 4 * BLOCK_IDS:
            data = b"".join(held)
            whole = size - size % (4 * BLOCK_IDS)
            for start in range(0, whole, 4 * BLOCK_IDS):
                part = pack(np.frombuffer(data, "<u4", BLOCK_IDS, start), width)
                blocks.append(at)
                at += len(part) + 1
                yield part
            held, size = [data[whole:]], size - whole
    if size:
        blocks.append(at)
        yield pack(np.frombuffer(b"".join(held), "<u4"), width)
    if doc_ids:
        has_id = np.array([d is not None for d in doc_ids])
        yield np.array([d or 0 for d in doc_ids], "<i8").tobytes() + np.array(starts, "<i8").tobytes() + has_id.tobytes()
        yield np.array(blocks, "<i8").tobytes()
        yield _TRAILER.pack(number, len(doc_ids), n_ids, len(blocks), width, _MARK)


def write(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int,
    text_per_file: int = TEXT_PER_FILE,
) -> None:
    """Write the token ids of every ``text`` to files in ``path``, in ascending order of ``doc_id``.

    ``tokenizer`` is the text of a tokenizer file.  ``end_id`` ends every document, so
    null and empty texts have just this id.  Documents without an id come first,
    rows with the same id stay apart, in the order of their texts.  Other columns
    are left out.  ``path`` must not exist yet.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"))
    sent = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = np.uint32(end_id).tobytes()
    total = docs.agg(F.sum(F.length("text"))).first()[0] or 0

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Shared.get(sent.value)

        def documents() -> Iterator[tuple[int | None, bytes]]:
            for batch in batches:
                doc_ids = iter(batch.column(0).to_pylist())
                for texts in _chunks(batch.column(1)):
                    for ids in encoder.encode(texts):
                        yield next(doc_ids), ids + end

        width = max(encoder.width, int(end_id).bit_length())
        for part in file_parts(documents(), width, TaskContext.get().partitionId()):
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.binary())], ["value"])

    # The text's hash parts rows with the same id, however many there are.
    ordered = docs.withColumn("_hash", F.xxhash64("text"))
    ordered = ordered.repartitionByRange(1 + total // text_per_file, "doc_id", "_hash")
    ordered = ordered.sortWithinPartitions("doc_id", "_hash", "text").select("doc_id", "text")
    # The cast keeps all bytes as they are.
    lines = ordered.mapInArrow(parts, "value binary").select(F.col("value").cast("string"))
    lines.write.options(maxRecordsPerFile=0, compression="none", lineSep="\n").text(path)


def read(spark: SparkSession, path: str) -> DataFrame:
    """Per document: file number, doc_id, place in the file, and token ids.

    ``start`` counts the token ids before it in its file.  ``ids`` has unsigned 32-bit
    little-endian numbers, as ``numpy.frombuffer`` takes them.
    """
    schema = "file long, doc_id long, start long, ids binary"
    files = spark.read.format("binaryFile").load(path).where("length > 0").select("content")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["file", "doc_id", "start", "ids"]
        for batch in batches:
            for content in batch.column(0):
                file = TokenFile(content.as_py())
                first, size, held = 0, 0, []
                for i, ids in enumerate(file.documents(), 1):
                    held.append(ids.tobytes())
                    size += len(held[-1])
                    if size >= 4 * CHUNK_BYTES or i == len(file.doc_ids):
                        here = slice(first, i)
                        columns = [
                            pa.array([file.number] * len(held), pa.int64()),
                            pa.array(file.doc_ids[here], pa.int64(), mask=~file.has_id[here]),
                            pa.array(file.starts[:-1][here], pa.int64()),
                            pa.array(held, pa.binary()),
                        ]
                        yield pa.RecordBatch.from_arrays(columns, names)
                        first, size, held = i, 0, []

    return files.mapInArrow(documents, schema)


def with_corpus_start(documents: DataFrame) -> DataFrame:
    """``start`` counted over all files in order, for documents with ``file``, ``start`` and ``n_tokens``.

    The running sum has one row for each file.
    """
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    totals = documents.groupBy("file").agg(F.sum("n_tokens").alias("_total"))
    offsets = totals.select("file", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_before"))
    joined = documents.join(offsets, "file")
    return joined.withColumn("start", F.col("start") + F.col("_before")).drop("_before")
