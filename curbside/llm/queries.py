"""The operators applied to whole tables.

Every function takes (spark, data_dir), where data_dir holds the Parquet tables
documents, embeddings, pages, benchmark and labels, and returns one row for each
document, vector or page unless it says otherwise.  Tokenizer files are looked up
in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm import (
    byte_bpe,
    decontamination,
    jaccard_join,
    language_id,
    packing,
    passage_dedup,
    quality,
    suffix_dedup,
    token_counts,
    url_reputation,
    vector_dedup,
)

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
#: Host and path of pages that are decided without evidence.
URL_RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def earlier_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of each document, how many occur in earlier documents, and a digest of the rest."""
    kept = suffix_dedup.remove_earlier_text(_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document from a classifier that needs no labels, and whether to keep it."""
    return quality.score_quality(_table(spark, data_dir, "documents"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for each document and benchmark item it contains."""
    return decontamination.find_contaminated(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of shingles and group of near-duplicates of each document."""
    return jaccard_join.join_similar(_table(spark, data_dir, "documents")).drop("row")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds 4096 tokens."""
    return token_counts.count_tokens(_table(spark, data_dir, "documents"), tokenizer_file(PIECE_MODEL))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of each page.

    A page's url ends in the number of the document taken from it; where that
    document is labelled, the page counts as good if it has quality and is not toxic.
    """
    labels = _table(spark, data_dir, "labels").groupBy(F.col("doc_id").alias("number")).agg(
        F.min(((F.col("quality") == 1) & (F.col("toxic") == 0)).cast("long")).alias("good")
    )
    number = F.regexp_extract("url", r"://[^/?#]*/[^/?#]*/(\d+)", 1).try_cast("long")
    pages = _table(spark, data_dir, "pages").select("page_id", "url", number.alias("number")).join(labels, "number", "left")
    return url_reputation.filter_urls(pages, URL_RULES)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of byte-level BPE tokens of each document, with digests of its ids and of the text decoded from them."""
    ranks = tokenizer_file(BYTE_RANKS)
    decoded = byte_bpe.decode(byte_bpe.encode(_table(spark, data_dir, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id", byte_bpe.token_number().alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document, how many repeated passages cover, and a digest of the rest."""
    kept = passage_dedup.remove_repeated_passages(_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def linked_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and group of each vector at a cosine of 0.95."""
    return vector_dedup.link_vectors(_table(spark, data_dir, "embeddings"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, learned from three quarters of the documents; the rest is held out for testing."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = language_id.identify(docs, language_id.train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every piece of a document in training sequences of 2048 tokens, with a checksum of its ids."""
    pieces = packing.pack(_table(spark, data_dir, "documents"), tokenizer_file(WORD_TOKENIZER))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
