"""Groups of spelling variants: rare words next to a much more frequent one.

Two words are near if one letter inserted, deleted or replaced turns one into the
other.  Finding such pairs takes no comparing of words.  A word split at a
position names two trie nodes: its beginning is a node of the trie of all words,
its end one of the trie of all words read backwards.  With nodes numbered,

*   words that agree but for one replaced letter have the same pair of numbers
    when each skips its letter at that position;
*   a word with one letter more has, skipping it, the pair that the other word
    has with nothing skipped.

So near words meet in a join on two integers.  A pair of nodes belongs to one
word without a skip and to at most one for every letter of the alphabet with one,
which bounds every group of the join whatever the corpus.  A node's number is computed from the
letters on its path, so tasks agree on it without exchanging a trie; that pairs
are really near is checked on the words themselves.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.llm.rolling import mix, part, running
from curbside.llm.texts import parts
from curbside.sources.stages import ensure_checkpoint_dir

LETTERS = re.compile("[A-Za-z\u00c0-\u00ff]+")
LOWER = {upper: upper + 32 for upper in range(65, 91)}
LEAST_LETTERS = 6
LEAST_OCCURRENCES = 5
#: How many times as frequent the form of a word must be.
RATIO = 5
#: Different words a task counts before it hands them on.
HELD_WORDS = 300_000
#: Longer texts are counted in parts.
PART_CHARS = 1_000_000
#: Letters whose node pairs leave a task together.
BATCH_LETTERS = 500_000


def count_words(docs: DataFrame, least_letters: int = LEAST_LETTERS) -> DataFrame:
    """(word, n) of all runs of letters in the documents' whole texts, A-Z read as a-z; null texts have none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def counted() -> pa.RecordBatch:
            long_enough = [(word.translate(LOWER), n) for word, n in seen.items() if len(word) >= least_letters]
            words, times = zip(*long_enough) if long_enough else ((), ())
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(times, pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0).to_pylist():
                for piece in parts(text, PART_CHARS):
                    seen.update(LETTERS.findall(piece))
                    if len(seen) > HELD_WORDS:
                        yield counted()
                        seen.clear()
        yield counted()

    texts = docs.where(F.col("text").isNotNull()).select("text")
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def node_pairs(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(forward node, backward node, word, skipped) for every position of the words, with its letter skipped and without.

    The end of a word is a position too, at which nothing can be skipped.
    """
    sizes = np.array([len(word) for word in words], np.int64)
    points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    sums = running(mix(points + np.uint64(1)))
    ends = np.cumsum(sizes)
    word = np.repeat(np.arange(len(words)), sizes + 1)
    starts = (ends - sizes)[word]
    at = np.arange(len(word)) - word  # the end of one word and the beginning of the next are the same place
    forward, end = part(sums, starts, at), ends[word]
    inner = at < end
    backward = np.concatenate([part(sums, at, end), part(sums, at[inner] + 1, end[inner])])
    skipped = np.repeat([False, True], [len(word), int(inner.sum())])
    return np.concatenate([forward, forward[inner]]), backward, np.concatenate([word, word[inner]]), skipped


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(id, near): both directions of every pair of near words in ``vocabulary`` (id, word)."""

    def name_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, words = batch.column(0).to_numpy(), batch.column(1).to_pylist()
            group = np.cumsum([len(word) for word in words]) // BATCH_LETTERS
            for own in np.split(np.arange(len(words)), np.flatnonzero(np.diff(group)) + 1):
                forward, backward, word, skipped = node_pairs([words[i] for i in own])
                columns = [forward.view(np.int64), backward.view(np.int64), ids[own][word], skipped]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["forward", "backward", "id", "skipped"])

    pairs = vocabulary.select("id", "word").mapInArrow(name_nodes, "forward long, backward long, id long, skipped boolean")
    others = pairs.select("forward", "backward", F.col("id").alias("near"), F.col("skipped").alias("both"))
    met = pairs.where("skipped").join(others, ["forward", "backward"]).where(F.col("id") != F.col("near"))
    # A replaced letter is found from both words, an inserted one only from the longer.
    ways = F.when(F.col("both"), F.array(F.struct("id", "near"))).otherwise(
        F.array(F.struct("id", "near"), F.struct(F.col("near").alias("id"), F.col("id").alias("near")))
    )
    return met.select(F.inline(ways)).distinct()


def group_variants(
    counts: DataFrame, ratio: int = RATIO, least_letters: int = LEAST_LETTERS, least_occurrences: int = LEAST_OCCURRENCES
) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every word in ``counts`` (word, n) that is long and frequent enough.

    ``form`` is the near word with the largest n, the first in code-point order if
    several have it, provided n is at least ``ratio`` times the word's own; null if
    there is none.  ``root`` is where following the forms ends, the word itself
    without a form.  An empty table gives no rows.
    """
    ensure_checkpoint_dir(counts.sparkSession)
    vocabulary = counts.where((F.col("n") >= least_occurrences) & (F.char_length("word") >= least_letters))
    vocabulary = vocabulary.select("word", "n").checkpoint().withColumn("id", F.monotonically_increasing_id())
    near = vocabulary.select(F.col("id").alias("near"), F.col("word").alias("near_word"), F.col("n").alias("near_n"))
    found = near_words(vocabulary).join(near, "near").join(vocabulary.select("id", "word", "n"), "id")
    found = found.where(F.levenshtein("word", "near_word", 1) == 1)
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near_word").alias("form"))).alias("best")
    forms = found.groupBy("id").agg(F.count("*").alias("n_near"), best)
    named = vocabulary.join(forms, "id", "left").withColumn("form_n", -F.col("best.less"))
    is_form = F.col("form_n") >= ratio * F.col("n")
    named = named.select(
        "word", F.when(is_form, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(is_form, F.col("form_n")).alias("form_n"),
    ).checkpoint()
    roots = last_forms(named.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return named.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def last_forms(links: DataFrame) -> DataFrame:
    """(word, root): where following ``links`` (word, root) ends.

    Every round doubles the steps taken.  As n grows by a factor with each step, a handful of rounds is enough.
    """
    while True:
        after = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        followed = links.join(after, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further").checkpoint()
        links = followed.select("word", "root")
        if not followed.where("further IS NOT NULL").limit(1).count():
            return links
