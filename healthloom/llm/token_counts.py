"""Token counts of documents of any length."""

from __future__ import annotations

import re
from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from healthloom.llm.pieces import piece_encoder, text_runs


class ChunkedCounter:
    """Counts the tokens of long texts from encodings of overlapping chunks.

    Neighbouring chunks are spliced in their overlap, where in both encodings a
    word has just ended and the next token begins at the same place.  There the
    tokenizer's search for words stands at the same point of the same text, so
    all that follows is equal.  An overlap without such a place is widened; if
    the whole chunk has none (one endless word), the chunk itself is doubled,
    so the work stays in proportion to the text.
    """

    def __init__(self, tokenizer, chunk: int = 16_384, overlap: int = 128):
        self.tokenizer, self.chunk, self.overlap = tokenizer, chunk, overlap
        suffix = tokenizer.model.end_of_word_suffix
        if not suffix:
            raise ValueError("this tokenizer does not mark the ends of words")
        self.ends_word = np.zeros(tokenizer.get_vocab_size(), bool)
        for token, i in tokenizer.get_vocab().items():
            self.ends_word[i] = token.endswith(suffix)
        # Added tokens are found before anything else, so no chunk may cut one.
        added = sorted((t.content for t in tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.added = re.compile("|".join(map(re.escape, added)) if added else "(?!)")

    def count(self, text: str) -> int:
        """Tokens of a text."""
        parts = self.added.split(text)
        return len(parts) - 1 + sum(map(self._count_plain, parts))

    def _encode(self, text: str, begin: int, end: int):
        """Token starts in the text, and whether each stands right behind a word's end."""
        found = self.tokenizer.encode(text[begin:end], add_special_tokens=False)
        ends = self.ends_word[np.array(found.ids, np.int64)]
        return [begin + start for start, _ in found.offsets], np.concatenate([[False], ends[:-1]]) if len(ends) else ends

    def _count_plain(self, text: str) -> int:
        total, begin, end = 0, 0, self.chunk
        left = self._encode(text, begin, end)
        while end < len(text):
            width, splice = self.overlap, None
            while splice is None and width < end - begin:
                right = self._encode(text, end - width, end + self.chunk)
                splice, width = self._splice(left, right, end), 4 * width
            if splice is None:
                end += end - begin
                left = self._encode(text, begin, end)
                continue
            before, after = splice
            total += before
            begin, end = right[0][after], end + self.chunk
            left = right[0][after:], right[1][after:]
        return total + len(left[0])

    @staticmethod
    def _splice(left, right, end: int):
        """How many tokens stand before the first common place, in the left and in the right encoding."""
        for j in np.flatnonzero(right[1]).tolist():
            place = right[0][j]
            if place >= end:
                return None
            i = bisect_left(left[0], place)
            if i < len(left[0]) and left[0][i] == place and left[1][i]:
                return i, j
        return None


def count_tokens(docs: DataFrame, definition: str, text: str = "text", limit: int = 2048,
                 chunk: int = 16_384, overlap: int = 128) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` to documents.

    ``definition`` is the JSON of a tokenizer that drops white space and marks
    the ends of words.  Texts of more than ``chunk`` bytes are encoded in
    overlapping chunks and spliced; those within one chunk need no splice and
    are looked up piece by piece.  A null text counts as empty.  Every column
    but the text is kept; repeated rows are counted each; columns that bear the
    new names are replaced.
    """
    kept = docs.drop("n_bytes", "n_tokens", "over_limit")
    others = [c for c in kept.columns if c != text]
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def count(batches):
        encoder = piece_encoder(shared.value)
        long = ChunkedCounter(encoder.tokenizer, chunk, overlap)
        for batch in batches:
            lengths, counts = [], []
            for _, run in text_runs(batch.column(batch.num_columns - 1)):
                short = iter(encoder.encode_all([value for value in run if len(value) <= chunk]))
                lengths += map(len, run)
                counts += [len(next(short)) if len(value) <= chunk else long.count(value.decode()) for value in run]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(lengths, pa.int64()), pa.array(counts, pa.int64())],
                [*batch.schema.names[:-1], "n_bytes", "n_tokens"])

    given = kept.select(*others, F.col(text).cast("binary").alias("_text"))
    fields = given.drop("_text").schema.add("n_bytes", "long").add("n_tokens", "long")
    return given.mapInArrow(count, fields).withColumn("over_limit", F.col("n_tokens") > limit)
