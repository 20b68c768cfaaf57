"""Token counts with a SentencePiece model.

Texts are encoded in batches inside Arrow functions and only the lengths leave
the worker.  Batches hold about the same number of characters, so one group of
long documents does not make one batch huge.  A long text is first cut at safe
boundaries: a single space between two other characters.  No piece of the
vocabulary continues across such a space, and the model itself puts the space
back at the start of a part, so the parts' counts add up to the text's count.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART_CHARS = 16_384
BATCH_CHARS = 1_048_576
#: How the model writes a space; the same character in a text counts as one.
SPACE_MARK = "▁"
SPACES = " " + SPACE_MARK


@functools.lru_cache(maxsize=4)
def _processor(model_file: str):
    """The model, and whether its pieces allow cutting texts at single spaces."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    inner = re.compile(f"[^{SPACE_MARK}]{SPACE_MARK}")
    pieces_end_at_spaces = not any(inner.search(model.id_to_piece(i)) for i in range(model.get_piece_size()))
    keeps_spaces = len(model.encode("a   b")) > len(model.encode("a b"))
    return model, pieces_end_at_spaces and keeps_spaces


def split_safely(text: str, part_chars: int = PART_CHARS) -> list[str]:
    """Parts of a text whose token counts add up to that of the whole.

    The single space at each cut is left out; a text without one stays whole.
    """
    parts, start, look = [], 0, part_chars
    while (cut := text.find(" ", look)) != -1 and cut + 1 < len(text):
        if text[cut - 1] in SPACES or text[cut + 1] in SPACES:
            look = cut + 1
            continue
        parts.append(text[start:cut])
        start, look = cut + 1, cut + 1 + part_chars
    return [*parts, text[start:]]


def token_lengths(texts: list[str | None], model_file: str) -> list[int]:
    """Number of tokens of each text; null and empty texts have none."""
    model, splittable = _processor(model_file)
    totals = [0] * len(texts)
    parts: list[str] = []
    owners: list[int] = []
    size = 0

    def encode() -> None:
        for owner, ids in zip(owners, model.encode(parts, num_threads=1)):
            totals[owner] += len(ids)
        parts.clear()
        owners.clear()

    for i, text in enumerate(texts):
        if not text:
            continue
        for part in split_safely(text) if splittable and len(text) > PART_CHARS else [text]:
            parts.append(part)
            owners.append(i)
            size += len(part)
            if size >= BATCH_CHARS:
                encode()
                size = 0
    if parts:
        encode()
    return totals


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) of every document.

    ``model_file`` must exist on every worker.  Text that looks like a special
    token counts as ordinary text.  Null text counts as empty; repeated rows and
    null ids are kept as they are, one output row for each input row.
    """

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = token_lengths(batch.column(2).to_pylist(), model_file)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(n, pa.int64())], ["doc_id", "n_bytes", "n_tokens"]
            )

    sized = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    counted = sized.mapInArrow(lengths, f"doc_id {id_type}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
