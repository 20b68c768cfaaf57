"""From raw documents to token ids: the stages of a training corpus.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps with
all their columns; the last returns token ids.  ``run`` applies them in turn and
stores the result of each as Parquet in the cluster's shared folder, so a lost
executor never makes an earlier stage run again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm import byte_bpe, decontamination, jaccard_join, language_id, passage_dedup
from curbside.llm.queries import BYTE_RANKS, tokenizer_file
from curbside.sources.stages import ensure_checkpoint_dir

#: Share of a text's letters that must be in its main language.
LEAST_LANGUAGE_SHARE = 0.5


def with_row(docs: DataFrame) -> DataFrame:
    """(doc_id, text, row); row holds all other columns, so their names can't clash and the text travels once."""
    others = [F.col("`" + c.replace("`", "``") + "`").alias(c) for c in docs.columns if c != "text"]
    return docs.select("doc_id", "text", F.struct(*others).alias("row"))


def from_row(rows: DataFrame, docs: DataFrame, new: dict[str, Column]) -> DataFrame:
    """The columns of ``docs`` out of ``row``, but those in ``new``."""
    return rows.select(*(new.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns))


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that are mostly in one of the corpus's languages; a missing ``lang`` is filled in.

    Texts that are null or without letters go.
    """
    found = language_id.identify(with_row(docs), language_id.train(docs), carry=("text", "row"))
    kept = found.where((F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SHARE))
    return from_row(kept, docs, {"lang": F.coalesce("row.lang", "lang_pred"), "text": F.col("text")})


def one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return jaccard_join.keep_one_of_each(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take passages that already occur in an earlier place out of the texts; documents that are nothing else go.

    The first occurrence, in the document with the smallest id, stays, so no passage leaves the corpus.
    The other words keep their white space, but a shortened text does not end in any.
    """
    found = passage_dedup.remove_repeated_passages(with_row(docs), carry=("row",), keep_first=True)
    text = F.when(F.col("n_removed") > 0, F.rtrim("kept", F.lit(" \t\n\v\f\r"))).otherwise(F.col("kept"))
    new = {"text": text}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(F.col("n_removed") > 0, F.length(text).cast(docs.schema["n_chars"].dataType)).otherwise(F.col("row.n_chars"))
    return from_row(found.where((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words"))), docs, new)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.without_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """(doc_id, lang, source, n_tokens, ids, exact): the encoded texts, and whether decoding gives the text back.

    ``lang`` and ``source`` are left out where the documents lack them.
    """
    ranks = tokenizer_file(BYTE_RANKS)
    about = [c for c in ("lang", "source") if c in docs.columns]
    texts = docs.select("doc_id", "text", *about, F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("digest"))
    rows = byte_bpe.decode(byte_bpe.encode(texts, ranks, carry=(*about, "digest")), ranks)
    exact = F.sha2("decoded", 256) == F.col("digest")
    return rows.select("doc_id", *about, byte_bpe.token_number().alias("n_tokens"), "ids", exact.alias("exact"))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_similar),
    ("repeated passages", without_repeated_passages),
    ("benchmark", without_benchmark),
    ("tokens", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
