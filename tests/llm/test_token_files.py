"""Packed token files against the tokenizers library and plain Python."""

from __future__ import annotations

import os
import random
import tempfile
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from quill.llm import token_files

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def texts() -> list[str]:
    rng = random.Random(5)
    odd = ["", " ", "<|endoftext|>.", "a<|startoftext|>b.", "don't WE'LL...", "x\x1cy\x85z q", "Σας ΣΑΣ. ΣΑΣ"]
    odd += ["é. éa!", "12.5,7 ½. x²!", "中文. \U0001f600, …. .…", "a\x00b\tc", "ab " * 90_000, "…a. ª."]
    for _ in range(400):
        letters = rng.choice(["ab. ", "the,rain ", "éè! a", "'s'll t", "a1 .;", "İß́ "])
        odd.append("".join(rng.choice(letters) for _ in range(rng.choice([3, 12, 60]))))
    return odd


def test_encoder_equals_the_library():
    known = Tokenizer.from_file(TOKENIZER)
    with open(TOKENIZER, encoding="utf-8") as file:
        own = token_files.Encoder(file.read())
    assert own.by_word
    for text in texts():
        ids = np.frombuffer(own.encode([text.encode()])[0], np.uint32)
        assert ids.tolist() == known.encode(text, add_special_tokens=False).ids, text[:80]


def test_other_tokenizers_encode_whole_texts():
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    own = token_files.Encoder(known.to_str())
    assert not own.by_word
    for text in texts()[:60]:
        ids = np.frombuffer(own.encode([text.encode()])[0], np.uint32)
        assert ids.tolist() == known.encode(text, add_special_tokens=False).ids, text[:80]


def test_encoder_forgets_words_and_stays_right(monkeypatch):
    monkeypatch.setattr(token_files, "CACHED_WORDS", 5)
    known = Tokenizer.from_file(TOKENIZER)
    own = token_files.Encoder(known.to_str())
    for text in texts()[7:] * 2:
        ids = np.frombuffer(own.encode([text.encode()])[0], np.uint32)
        assert ids.tolist() == known.encode(text, add_special_tokens=False).ids, text[:80]


@pytest.mark.parametrize("width", range(1, 33))
def test_packing_is_reversible_and_small(width):
    ids = np.random.default_rng(width).integers(0, 1 << width, 1003, np.uint32)
    data = token_files.pack(ids, width)
    assert len(data) == (1003 + 7) // 8 * width
    assert (token_files.unpack(data, 1003, width) == ids).all()
    assert (token_files.unpack(data, 5, width) == ids[:5]).all()
    assert token_files.pack(ids[:0], width) == b""


def test_file_gives_any_range(monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 16)
    ids = np.arange(1000, dtype=np.uint32) % 50
    docs = [(i or None, ids[i * i : (i + 1) * (i + 1)].tobytes()) for i in range(30)] + [(99, b"")]
    file = token_files.TokenFile(b"".join(part + b"\n" for part in token_files.file_parts(iter(docs), 6, 3)))
    assert [d.tobytes() for d in file.documents()] == [d for _, d in docs]
    assert (file.number, file.n_ids, file.has_id.tolist()) == (3, 900, [False] + [True] * 30)
    for start, end in [(0, 900), (15, 17), (16, 32), (5, 5), (899, 900), (0, 1)]:
        assert (file.ids(start, end) == ids[start:end]).all()


def test_files_hold_all_documents_in_order(spark):
    known = Tokenizer.from_file(TOKENIZER)
    rows = [(i * 7 % 501, t, 1) for i, t in enumerate(texts())]
    rows += [(None, "no id", 1), (3, None, 1), (3, "again", 2), (3, "again", 2), (-5, "first", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(5)
    path = os.path.join(tempfile.mkdtemp(), "files")
    token_files.write(docs, path, known.to_str(), 2, text_per_file=40_000)
    found = token_files.read(spark, path).selectExpr("*", "octet_length(ids) div 4 as n_tokens").cache()
    assert found.select("file").distinct().count() > 3

    got = token_files.with_corpus_start(found).orderBy("start").collect()
    ids = [np.frombuffer(r.ids, np.uint32).tolist() for r in got]
    expected = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    assert [r.doc_id for r in got] == [r[0] for r in expected]
    assert [r.start for r in got] == [0, *np.cumsum([len(i) for i in ids])[:-1].tolist()]
    coded = [(i, known.encode(t or "", add_special_tokens=False).ids + [2]) for i, t, _ in rows]
    key = lambda pair: (pair[0] is not None, pair[0] or 0, pair[1])
    assert sorted(zip([r.doc_id for r in got], ids, strict=True), key=key) == sorted(coded, key=key)


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    path = os.path.join(tempfile.mkdtemp(), "files")
    with open(TOKENIZER, encoding="utf-8") as file:
        token_files.write(docs, path, file.read(), 2)
    assert token_files.read(spark, path).count() == 0


def test_job_describes_the_files(spark, sf0001):
    from quill.llm import jobs

    known = Tokenizer.from_file(TOKENIZER)
    docs = {r.doc_id: r.text or "" for r in jobs.read(spark, sf0001, "documents").collect()}
    start = 0
    got = jobs.document_token_files(spark, sf0001).orderBy("start").collect()
    assert [r.doc_id for r in got] == sorted(docs)
    for row in got:
        ids = np.array([*known.encode(docs[row.doc_id], add_special_tokens=False).ids, 2], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
