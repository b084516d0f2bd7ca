"""Byte-pair encoding and decoding with a given vocabulary.

A word is encoded from left to right with the longest token that matches at
each place, found for all places in one Aho-Corasick pass.  A token may follow
another only if byte-pair merging of the two together would give just these
two; otherwise a shorter token is tried, and when none fits, the encoder steps
back by one token and never enters that place again.  The result equals that of
applying the merges by rank, in time linear in the length of the word.

Decoding copies the tokens' bytes out of one table by offset and length.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

# Splits a text into the words that byte-level merging never crosses.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Encoded words after which a task forgets those that it hasn't met since the
# last time, and the longest word that it keeps.
CACHED_WORDS = 200_000
CACHED_LENGTH = 64
# Token pairs whose compatibility a task remembers before it starts anew.
CACHED_PAIRS = 400_000
# Texts are encoded and sent on together up to about this many bytes.
PIECE_BYTES = 1 << 21

_NEVER = 1 << 30
_CODED = StructType().add("tokens", ArrayType(IntegerType())).add("decoded", StringType())


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves, the others for the characters
    from U+0100 on, in order.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class _Recent:
    """Results of a function of short strings, kept while they are in use."""

    def __init__(self, make: Callable[[str], bytes]) -> None:
        self.make = make
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def joined(self, keys: list[str]) -> bytes:
        """The results for all keys, one after the other."""
        found = list(map(self.known.get, keys))
        if None in found:
            found = [self._get(k) if f is None else f for k, f in zip(keys, found, strict=True)]
        return b"".join(found)

    def _get(self, key: str) -> bytes:
        result = self.known.get(key) or self.older.get(key) or self.make(key)
        if len(key) <= CACHED_LENGTH:
            if len(self.known) >= CACHED_WORDS:
                self.known, self.older = {}, self.known
            self.known[key] = result
        return result


class Vocabulary:
    """Tokens, merge ranks and special tokens of a byte-level tokenizer file's text."""

    def __init__(self, text: str) -> None:
        spec = json.loads(text)
        to_byte = byte_characters()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ids = {t: i for t, i in spec["model"]["vocab"].items() if t not in special}
        size = 1 + max([*ids.values(), *special.values()])

        # Decoding: every token's bytes in one table.
        content = [b""] * size
        for token, i in ids.items():
            content[i] = bytes(map(to_byte.__getitem__, token))
        for token, i in special.items():
            content[i] = token.encode()
        self.lengths = np.array([len(c) for c in content], np.int64)
        self.offsets = np.cumsum(self.lengths) - self.lengths
        self.table = np.frombuffer(b"".join(content), np.uint8)

        # Encoding: how each token was merged, and when.
        self.made_at = dict.fromkeys(ids.values(), -1)
        self.parts: dict[int, tuple[int, int]] = {}
        self.merges: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair, whole = (ids[left], ids[right]), ids[left + right]
            self.merges[pair] = rank
            if whole not in self.parts:
                self.parts[whole], self.made_at[whole] = pair, rank

        # Tokens are matched as text with a character for each byte.
        self.matcher = ahocorasick.Automaton()
        by_bytes = {content[i].decode("latin-1"): i for i in ids.values()}
        for key, i in by_bytes.items():
            self.matcher.add_word(key, i)
        self.matcher.make_automaton()
        self.sizes = self.lengths.tolist()
        self.shorter = [-1] * size
        for key, i in by_bytes.items():
            cut = next((k for k in range(len(key) - 1, 0, -1) if key[:k] in by_bytes), 0)
            self.shorter[i] = by_bytes[key[:cut]] if cut else -1

        self.fits: dict[int, bool] = {}
        self.words = _Recent(self._word_ids)
        self.special = special
        names = sorted(special, key=len, reverse=True)
        self.special_pattern = regex.compile("|".join(map(regex.escape, names)) or r"(?!)")
        self.word_pattern = regex.compile(WORD_PATTERN)

    def forget(self) -> None:
        """Drop what was remembered: workers live on, and other jobs need the memory."""
        self.fits.clear()
        self.words = _Recent(self._word_ids)

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens gives exactly these two.

        Going back in time, the pieces next to the boundary are the last part
        of ``left`` and the first part of ``right``.  The boundary would have
        been merged away if two pieces that lay there together have a merge
        that comes before either was itself merged into its whole; of equal
        merges, the one further left comes first.
        """
        a, b, a_ends, b_ends, fits = left, right, _NEVER, _NEVER, True
        while True:
            rank = self.merges.get((a, b), _NEVER)
            if rank < a_ends and rank <= b_ends and rank != _NEVER:
                fits = False
                break
            if self.made_at[a] < 0 and self.made_at[b] < 0:
                break
            # Undo the later of the merges that made the two pieces; of the same
            # merge on both sides, the right one.
            if self.made_at[a] > self.made_at[b]:
                a_ends, a = self.made_at[a], self.parts[a][1]
            else:
                b_ends, b = self.made_at[b], self.parts[b][0]
        if len(self.fits) >= CACHED_PAIRS:
            self.fits.clear()
        self.fits[left << 32 | right] = fits
        return fits

    def encode_word(self, data: str) -> list[int]:
        """Token ids of one word, given with a character for each byte."""
        sizes, shorter, fits, size = self.sizes, self.shorter, self.fits, len(data)
        longest = [-1] * (size + 1)
        for end, token in self.matcher.iter(data):
            # Longer matches from the same start come later.
            longest[end + 1 - sizes[token]] = token
        found: list[int] = []
        dead: set[int] = set()
        at, token = 0, longest[0]
        while at < size:
            while token >= 0:
                end = at + sizes[token]
                if end not in dead:
                    if not found:
                        break
                    fit = fits.get(found[-1] << 32 | token)
                    if self.compatible(found[-1], token) if fit is None else fit:
                        break
                token = shorter[token]
            if token >= 0:
                found.append(token)
                at = end
                token = longest[at]
            else:
                dead.add(at)
                token = found.pop()
                at -= sizes[token]
                token = shorter[token]
        return found

    def _word_ids(self, word: str) -> bytes:
        return array("i", self.encode_word(word.encode().decode("latin-1"))).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text, special tokens' strings included."""
        found, at = [], 0
        marks = [(m.start(), m.end()) for m in self.special_pattern.finditer(text)]
        for start, end in [*marks, (len(text), len(text))]:
            found.append(self.words.joined(self.word_pattern.findall(text[at:start] if marks else text)))
            if end > start:
                found.append(np.int32(self.special[text[start:end]]).tobytes())
            at = end
        return np.frombuffer(b"".join(found), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that aren't UTF-8 become U+FFFD."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ids) else 0
        at = np.arange(total) + np.repeat(self.offsets[ids] - (ends - lengths), lengths)
        return self.table[at].tobytes().decode("utf-8", errors="replace")


class _Shared:
    """Builds the vocabulary once in each Python worker."""

    text: str | None = None
    vocabulary: Vocabulary | None = None

    @classmethod
    def get(cls, text: str) -> Vocabulary:
        if cls.text != text:
            cls.text, cls.vocabulary = text, Vocabulary(text)
        return cls.vocabulary


def read_vocabulary(path: str) -> str:
    """The text of a tokenizer file that lies on the machine that starts the job."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def coded(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``docs`` with ``tokens``, the token ids of the whole ``text``, and ``decoded``, their text.

    Null and empty texts give no tokens and an empty text.  Strings of special tokens
    in a text become those tokens.  Columns that are named ``tokens`` or ``decoded``
    already are replaced.  ``vocabulary`` is the text of a tokenizer file, whose
    size doesn't depend on the data.
    """
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)
    given = docs.drop("tokens", "decoded")
    schema = StructType([*given.schema.fields, *_CODED.fields])
    at = given.columns.index("text")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _Shared.get(sent.value)
        for batch in batches:
            for part in _pieces(batch, at):
                ids = [words.encode(t.as_py() or "") for t in part.column(at)]
                decoded = pa.array(list(map(words.decode, ids)), pa.string())
                bounds = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                tokens = pa.ListArray.from_arrays(bounds, np.concatenate([np.zeros(0, np.int32), *ids]))
                yield pa.RecordBatch.from_arrays([*part.columns, tokens, decoded], schema.names)
        words.forget()

    return given.mapInArrow(apply, schema)


def _pieces(batch: pa.RecordBatch, text: int) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in pieces of about ``PIECE_BYTES`` of text, at least one row each."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(batch):
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + PIECE_BYTES, side="right")))
        yield batch.slice(start, end - start)
        start = end
