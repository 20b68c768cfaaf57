"""Language identification of whole texts, with spans for mixed-language ones.

A word's score for a language is the log-probability of its letter trigrams
(with word edges) under that language.  Script ranges narrow the candidates: a
language whose training text hardly uses the word's script is ruled out for it.
A Viterbi pass over the word scores, with a penalty for each switch of
language, then labels spans; the document's language is the one with most
letters in its spans.

Training counts cover every labelled document: each task counts its own rows
first, Spark sums the counts, and the table has a fixed number of entries per
language, so the model's size does not follow the corpus.
"""

from __future__ import annotations

import functools
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbside.llm.texts import return_memory

UNDETERMINED = "und"
TRIGRAM_SLOTS = 1 << 15
#: First and last code point of ranges that decide a word's script; other letters count as Latin.
SCRIPTS = {
    "greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x0400, 0x052F)],
    "armenian": [(0x0530, 0x058F)],
    "hebrew": [(0x0590, 0x05FF)],
    "arabic": [(0x0600, 0x06FF), (0x0750, 0x077F)],
    "devanagari": [(0x0900, 0x097F)],
    "bengali": [(0x0980, 0x09FF)],
    "tamil": [(0x0B80, 0x0BFF)],
    "thai": [(0x0E00, 0x0E7F)],
    "georgian": [(0x10A0, 0x10FF)],
    "hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "kana": [(0x3040, 0x30FF)],
    "han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF)],
}
SCRIPT_SLOTS = len(SCRIPTS) + 1
#: Share of a language's letters below which a script is not taken as its own.
SCRIPT_SHARE = 0.001
RULED_OUT = -50.0
SWITCH_PENALTY = 12.0
CACHE_WORDS = 300_000
GROUP_CHARS = 2_000_000


@functools.lru_cache(maxsize=1)
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """By code point: whether it is a letter, and its script (0: Latin and the rest)."""
    letters = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)
    scripts = np.zeros(0x110000, np.uint8)
    for number, ranges in enumerate(SCRIPTS.values(), 1):
        for first, last in ranges:
            scripts[first : last + 1] = number
    return letters, scripts


def _word_trigrams(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For all letters of the words in turn: trigram slot and word number; then for each word its script and letters."""
    letters, scripts = _characters()
    points = np.frombuffer((" " + " ".join(words) + " ").lower().encode("utf-32-le", "replace"), np.uint32)
    is_letter = letters[points]
    kept = np.where(is_letter, points, 32).astype(np.uint64)
    mixed = (kept[:-2] * np.uint64(0x9E3779B1) + kept[1:-1]) * np.uint64(0x85EBCA6B) + kept[2:]
    slots = (mixed * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(49)
    number = np.cumsum(points == 32)[1:-1] - 1
    at = np.flatnonzero(is_letter[1:-1])
    number = number[at]
    count = np.bincount(number, minlength=len(words))
    script = np.zeros(len(words), np.int64)
    script[number[::-1]] = scripts[points[1:-1][at]][::-1]  # of the word's first letter
    return slots[at].astype(np.int64), number, script, count


class LanguageModel:
    """Trigram log-probabilities and scripts of each language."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        """counts[language]: trigram slots, then letters by script."""
        self.languages = languages
        trigrams, scripts = counts[:, :TRIGRAM_SLOTS] + 0.1, counts[:, TRIGRAM_SLOTS:]
        self.log = np.log(trigrams / trigrams.sum(1, keepdims=True)).T.astype(np.float32)
        usual = scripts / np.maximum(scripts.sum(1, keepdims=True), 1) >= SCRIPT_SHARE
        self.ruled_out = np.where(usual | ~usual.any(0), 0, RULED_OUT).T.astype(np.float32)
        self.forget()

    def forget(self) -> None:
        """Drop the remembered words."""
        self.known: dict[str, int] = {}
        self.scores = np.zeros((0, len(self.languages)), np.float32)
        self.letters = np.zeros(0, np.int64)

    def rows(self, texts: list[list[str]]) -> np.ndarray:
        """Row of ``scores`` and ``letters`` of every word of the texts in turn."""
        if len(self.known) > CACHE_WORDS:
            self.forget()
        new = list(set().union(*texts).difference(self.known))
        if new:
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            slots, number, script, count = _word_trigrams(new)
            scores = np.stack([np.bincount(number, column[slots], len(new)) for column in self.log.T], 1)
            scores = scores.astype(float) + self.ruled_out[script] * (count > 0)[:, None]
            self.scores = np.concatenate([self.scores, scores.astype(np.float32)])
            self.letters = np.concatenate([self.letters, count])
        return np.fromiter((row for words in texts for row in map(self.known.__getitem__, words)), np.int64)

    def label_words(self, texts: list[list[str]], penalty: float) -> tuple[np.ndarray, np.ndarray]:
        """Viterbi labels and letter counts of every word of the texts in turn.

        All texts advance together, longest first, so one step is one array operation.
        """
        rows = self.rows(texts)
        scores, letters = self.scores[rows], self.letters[rows]
        sizes = np.array([len(words) for words in texts])
        order = np.argsort(-sizes, kind="stable")
        starts = (np.cumsum(sizes) - sizes)[order]
        active = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), side="left")
        best = np.zeros((len(texts), len(self.languages)), np.float32)
        came_from = np.empty(scores.shape, np.uint16)
        stay = np.arange(len(self.languages))
        for step, n in enumerate(active):
            now, at = best[:n], starts[:n] + step
            top = now.argmax(1)
            switched = np.take_along_axis(now, top[:, None], 1) - penalty
            better = switched > now
            came_from[at] = np.where(better, top[:, None], stay)
            best[:n] = np.where(better, switched, now) + scores[at]
        labels = np.empty(len(scores), np.uint16)
        state = best.argmax(1)
        for step in range(len(active) - 1, -1, -1):
            n = active[step]
            at = starts[:n] + step
            labels[at] = state[:n]
            state[:n] = came_from[at, state[:n]]
        return labels, letters

    def identify(self, texts: list[str | None], penalty: float = SWITCH_PENALTY) -> list[tuple[str, float, list]]:
        """(language, share of the letters in its spans, spans) of each text; a span is (lang, first_word, n_words)."""
        if not self.languages:
            return [(UNDETERMINED, 0.0, [])] * len(texts)
        split = [(text or "").split() for text in texts]
        labels, letters = self.label_words(split, penalty)
        out, begin = [], 0
        for words in split:
            own, weight = labels[begin : begin + len(words)], letters[begin : begin + len(words)]
            begin += len(words)
            total = weight.sum()
            if not total:
                out.append((UNDETERMINED, 0.0, []))
                continue
            share = np.bincount(own, weight, len(self.languages)) / total
            edges = [0, *(np.flatnonzero(own[1:] != own[:-1]) + 1).tolist(), len(own)]
            spans = [(self.languages[own[a]], a, b - a) for a, b in zip(edges, edges[1:])]
            top = int(share.argmax())
            out.append((self.languages[top], float(share[top]), spans))
        return out


def train(docs: DataFrame) -> LanguageModel:
    """Learn from every document with text and ``lang``; languages are ordered by name."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}

        def add(words: dict[str, Counter]) -> None:
            for lang, seen in words.items():
                slots, number, script, letters = _word_trigrams(list(seen))
                times = np.fromiter(seen.values(), np.int64, len(seen))
                total = totals.setdefault(lang, np.zeros(TRIGRAM_SLOTS + SCRIPT_SLOTS, np.int64))
                total[:TRIGRAM_SLOTS] += np.bincount(slots, times[number], TRIGRAM_SLOTS).astype(np.int64)
                total[TRIGRAM_SLOTS:] += np.bincount(script, times * letters, SCRIPT_SLOTS).astype(np.int64)

        for batch in batches:
            words, size = {}, 0
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words.setdefault(lang, Counter()).update(text.split())
                size += len(text)
                if size > GROUP_CHARS:
                    add(words)
                    words, size = {}, 0
            add(words)
            del words
            return_memory()
        for lang, total in totals.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(at)), pa.array(at, pa.int32()), pa.array(total[at])], ["lang", "slot", "n"]
            )

    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select(F.col("lang").cast("string"), "text")
    counts = labelled.mapInArrow(count, "lang string, slot int, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n"))
    by_lang = counts.groupBy("lang").agg(F.collect_list("slot").alias("slots"), F.collect_list("n").alias("n"))
    rows = sorted(by_lang.collect(), key=lambda r: r["lang"])  # one fixed-size table for each language
    table = np.zeros((len(rows), TRIGRAM_SLOTS + SCRIPT_SLOTS))
    for i, row in enumerate(rows):
        table[i, row["slots"]] = row["n"]
    return LanguageModel([row["lang"] for row in rows], table)


def identify(docs: DataFrame, model: LanguageModel, penalty: float = SWITCH_PENALTY, carry: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, lang_pred, score, spans) of every document and the columns of ``carry``, judged by its whole text alone.

    ``score`` is the share of the text's letters in spans of ``lang_pred``.  Null
    text, and text without letters, is ``und`` with score 0 and no spans.  Each
    input row gives one output row, repeated rows and null ids included.
    """
    span = pa.list_(pa.struct([("lang", pa.string()), ("first_word", pa.int32()), ("n_words", pa.int32())]))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    sent = ["doc_id", "text", *(c for c in carry if c != "text")]  # the text travels once

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.fill_null(pc.utf8_length(batch.column(1)), 0).to_pylist()
            begin = 0
            while begin < len(sizes):
                stop, size = begin, 0
                while stop < len(sizes) and (stop == begin or size < GROUP_CHARS):
                    size += sizes[stop]
                    stop += 1
                texts = batch.column(1).slice(begin, stop - begin).to_pylist()
                langs, scores, spans = zip(*shared.value.identify(texts, penalty))
                spans = [[{"lang": a, "first_word": b, "n_words": c} for a, b, c in row] for row in spans]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(begin, stop - begin), pa.array(langs), pa.array(scores), pa.array(spans, span),
                        *(batch.column(sent.index(c)).slice(begin, stop - begin) for c in carry),
                    ],
                    ["doc_id", "lang_pred", "score", "spans", *carry],
                )
                begin = stop
            return_memory()
        shared.value.forget()  # Spark keeps its workers, and other operators run in them too
        return_memory()

    found = StructType.fromDDL("lang_pred string, score double, spans array<struct<lang:string,first_word:int,n_words:int>>")
    schema = StructType([docs.schema["doc_id"], *found, *(docs.schema[c] for c in carry)])
    return docs.select(*sent).mapInArrow(run, schema)
