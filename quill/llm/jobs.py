"""The operators applied to a folder of tables.

Every job takes a Spark session and the folder that holds ``documents``,
``labels``, ``pages``, ``embeddings`` and ``benchmark`` as parquet tables, works
over whole tables and whole texts, and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..settings import run_dir
from . import (
    bpe,
    chat,
    decontamination,
    html,
    knn,
    language,
    lexical,
    phrases,
    quality,
    simhash,
    token_files,
    toxicity,
    urls,
)


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def bucket(key: str, buckets: int) -> Column:
    """A stable bucket of a row: CRC-32 of the key's decimal text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % buckets


# Categories of the toxicity chain, in order: the labels tell whether a text is
# junk, and whether it is toxic.
TOXICITY_CATEGORIES = {"junk": "1 - quality", "toxic": "toxic"}


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: doc_id, is_toxic, and each category's probability."""
    docs = read(spark, data_dir, "documents")
    chain = toxicity.train(docs, read(spark, data_dir, "labels"), TOXICITY_CATEGORIES)
    scored = docs.select("doc_id", toxicity.categories("text", chain, docs).alias("p"))
    return scored.select(
        "doc_id",
        toxicity.is_toxic(F.col("p"), chain, "toxic").alias("is_toxic"),
        F.col("p.toxic").alias("toxic_score"),
        F.col("p.junk").alias("junk_score"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: doc_id, held_out, score and predicted quality.

    A third of the documents is held out: their labels are never learnt from.
    """
    docs = read(spark, data_dir, "documents")
    held_out = bucket("doc_id", 3) == 1
    weights = quality.train(docs, read(spark, data_dir, "labels").where(~held_out))
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), quality.score("text", weights, docs).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_tokens(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Per document: doc_id, number of tokens, and digests of ids and decoded text.

    The decoded text comes from the token ids, so its digest equals that of the
    document's text whenever encoding and decoding are exact.
    """
    words = bpe.read_vocabulary(vocabulary or default_vocabulary())
    coded = bpe.coded(read(spark, data_dir, "documents").select("doc_id", "text"), words)
    joined = F.array_join(F.col("tokens").cast("array<string>"), ",")
    return coded.select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(joined, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Per conversation: figures and digests read back from its rendered form.

    Each row of ``conversations`` is one message.  Rows of the same turn are
    taken as separate messages, ordered by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    events = conversations.select(
        "conv_id",
        F.row_number().over(order).cast("long").alias("seq"),
        F.lit(chat.MESSAGE).alias("kind"),
        "role",
        "text",
    ).withColumn("turn", F.col("seq"))
    rendered = chat.render(chat.fold(events))
    read_back = rendered.select(
        "conv_id",
        F.length("formatted").cast("long").alias("formatted_chars"),
        chat.parse(F.col("formatted")).alias("turns"),
        chat.learnt_text(F.col("formatted"), F.col("loss_mask")).alias("learnt"),
    )
    told = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read_back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(told, ""), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def page_verdicts(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Per page: page_id, host, path, the rule that decides and the verdict."""
    judged = urls.verdicts(pages.select("page_id", "url"), rules)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: doc_id, fingerprint in hexadecimal and its group's smallest id."""
    found = simhash.near_duplicates(read(spark, data_dir, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = 5, every: int = 50) -> DataFrame:
    """The k best partners of every embedding whose id is divisible by ``every``."""
    vectors = read(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return knn.top_k(vectors, F.col("vec_id") % every == 0, k)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: doc_id, held_out, predicted language and score.

    A quarter of the documents is held out: nothing is learnt from them.
    """
    docs = read(spark, data_dir, "documents")
    held_out = bucket("doc_id", 4) == 2
    model = language.train(docs.where(~held_out))
    found = docs.select(
        "doc_id", held_out.alias("held_out"), language.identify("text", model, docs).alias("found")
    )
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that documents share with benchmark texts, longest for each pair."""
    docs, benchmark = read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    return decontamination.overlaps(docs, benchmark)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: page_id, url, the article's text and its length in characters."""
    pages = html.main_text(read(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_token_files(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None, end_id: int = 2, out: str | None = None
) -> DataFrame:
    """Write all documents as files of packed token ids, and describe what they hold.

    Per document, read back from the files: doc_id, start (token ids of all documents
    before it), n_tokens with the end id, and the CRC-32 of its ids as little-endian
    unsigned 32-bit numbers.  The files go to ``out``, or to a new shared folder.
    """
    words = bpe.read_vocabulary(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    out = out or run_dir(spark, "token-files")
    token_files.write(read(spark, data_dir, "documents"), out, words, end_id)
    n_tokens = (F.octet_length("ids") / 4).cast("long")
    found = token_files.read(spark, out).select(
        "file", "doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
    return token_files.with_corpus_start(found.checkpoint()).select("doc_id", "start", "n_tokens", "ids_crc32")


def benchmark_search(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k documents that fit each benchmark text best: item_id, rank, doc_id, score."""
    return lexical.top_documents(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"), k)


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language, the 2,000 phrases of two or three words that belong together most."""
    return phrases.collocations(read(spark, data_dir, "documents"))
