"""Benchmark decontamination: find test items inside documents.

Both sides are sets of word shingles.  An item counts as found when a document
holds at least ``containment`` of its shingles.  Items are partitioned by the size
of their shingles: SHINGLE_WORDS words, or all words of a shorter item, and a
document is cut into shingles of each size that occurs.  Searching works on MinHash
sketches whose length depends on the item: of an item with n shingles, a document may
lack at most n - ceil(containment * n), so the sketch keeps one more than that
of the smallest hash values, and a document that contains the item must hold at
least one of them, however long it is.  Sketch hits are then verified by the
exact share of the item's shingles.

Only DataFrame expressions run here.  The sketches are broadcast behind a check
of their number; beyond it they are joined by shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.sources.stages import ensure_checkpoint_dir

SHINGLE_WORDS = 5
#: Rows up to which a table of hashes or ids is broadcast.
BROADCAST_ROWS = 500_000


def word_hashes(text: Column) -> Column:
    """Hashes of the words, lower-cased and without punctuation; none for null."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def shingle_hashes(text: Column, sizes: list[int]) -> Column:
    """Hashes of the runs of as many words as each of ``sizes`` says; runs of different sizes have different hashes."""

    def runs(c: Column, size: int) -> Column:
        run = lambda i: F.xxhash64(*(F.get(c, i + k) for k in range(size)), *([F.lit(size)] if size < SHINGLE_WORDS else []))
        return F.when(F.size(c) >= size, F.transform(F.sequence(F.lit(0), F.size(c) - size), run)).otherwise(
            F.array().cast("array<bigint>")
        )

    # One-element array: the word codes are computed once and named for the runs.
    every = lambda c: F.concat(*(runs(c, size) for size in sizes)) if sizes else F.array().cast("array<bigint>")
    return F.transform(F.array(word_hashes(text)), every)[0]


def _join_small(big: DataFrame, small: DataFrame, on: str, how: str = "inner") -> DataFrame:
    """Join with ``small`` broadcast only if it is within BROADCAST_ROWS."""
    return big.join(F.broadcast(small) if small.count() <= BROADCAST_ROWS else small, on, how)


def find_contaminated(docs: DataFrame, items: DataFrame, containment: float = 0.8) -> DataFrame:
    """(doc_id, item_id, n_found, n_shingles) for every document that contains an item.

    ``items`` has item_id and text; repeated items are reported for each id, and
    repeated document rows once.  Items and documents without words match
    nothing; an item of under SHINGLE_WORDS words is found where all of them follow one another.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    size = F.least(F.size(word_hashes(F.col("text"))), F.lit(SHINGLE_WORDS))
    sized_items = items.select("item_id", "text", size.alias("size")).where("size > 0").checkpoint()
    sizes = sorted(r["size"] for r in sized_items.select("size").distinct().collect())
    hashes = F.coalesce(*(F.when(F.col("size") == s, shingle_hashes(F.col("text"), [s])) for s in sizes), F.array().cast("array<bigint>"))
    sets = sized_items.select("item_id", F.array_sort(F.array_distinct(hashes)).alias("hashes")).dropDuplicates(["item_id", "hashes"])
    n = F.size("hashes")
    needed = F.ceil(n * F.lit(containment) - 1e-9)
    sized = sets.select("item_id", "hashes", n.alias("n_shingles"), needed.alias("needed")).checkpoint()
    sketches = sized.select(F.explode(F.slice("hashes", F.lit(1), (n - F.col("needed") + 1).cast("int"))).alias("hash")).distinct()

    texts = docs.select(F.xxhash64("doc_id", "text").alias("key"), "doc_id", "text")  # ids may be null
    held = texts.select("key", F.explode(shingle_hashes(F.col("text"), sizes)).alias("hash"))
    suspects = _join_small(held, sketches, "hash", "left_semi").select("key").distinct().checkpoint()

    suspect_texts = _join_small(texts, suspects, "key", "left_semi")
    suspect_hashes = suspect_texts.select("key", "doc_id", F.explode(F.array_distinct(shingle_hashes(F.col("text"), sizes))).alias("hash"))
    wanted = sized.select("item_id", "n_shingles", "needed", F.explode("hashes").alias("hash"))
    return (
        _join_small(suspect_hashes, wanted, "hash")
        .groupBy("key", "doc_id", "item_id", "n_shingles", "needed")
        .agg(F.countDistinct("hash").alias("n_found"))
        .where(F.col("n_found") >= F.col("needed"))
        .select("doc_id", "item_id", "n_found", "n_shingles")
    )


def without_contaminated(docs: DataFrame, items: DataFrame, containment: float = 0.8) -> DataFrame:
    """The rows of ``docs`` that contain no item, with all their columns."""
    key = F.xxhash64("doc_id", "text")
    found = find_contaminated(docs.select(key.alias("doc_id"), "text"), items, containment)
    found = found.select(F.col("doc_id").alias("__key")).distinct().checkpoint()
    return _join_small(docs.withColumn("__key", key), found, "__key", "left_anti").drop("__key")
