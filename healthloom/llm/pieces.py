"""Encoding with the tokenizers library, once for each distinct piece between white space."""

from __future__ import annotations

import os
from array import array
from string import punctuation

import numpy as np

# Spark already runs one task per core, so the library must not start threads of its own.
os.environ["TOKENIZERS_PARALLELISM"] = "false"

MAX_PIECES = 1_200_000
MAX_PIECE_BYTES = 64

_kept: dict = {}


def read_tokenizer(path: str) -> str:
    """The JSON text of a tokenizer file, read on the driver and sent to the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


class PieceEncoder:
    """Token ids of texts under a tokenizer that drops white space.

    Such a tokenizer never forms a token across white space, so a text's ids
    are those of its pieces in order.  Words repeat; each piece is encoded by
    the library once and then looked up.  If the tokenizer also drops case and
    always parts a word from the sign behind it, a piece like ``Word.`` takes
    the ids of ``word`` and ``.``.  The table of pieces starts afresh when it
    reaches ``MAX_PIECES`` and keeps none longer than ``MAX_PIECE_BYTES``, which
    bounds its memory.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[bytes, bytes] = {}
        if not self._same("a b", "a", "b"):
            raise ValueError("this tokenizer keeps white space; pieces cannot be encoded one by one")
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.parts_words = not any(map(str.isalpha, added)) and all(self._same(f"Word{sign}", "word", sign) for sign in punctuation)

    def _same(self, whole: str, *parts: str) -> bool:
        ids, *others = (e.ids for e in self.tokenizer.encode_batch([whole, *parts], add_special_tokens=False))
        return ids == sum(others, [])

    def _learn(self, pieces: set[bytes]) -> list[bytes]:
        """Enter unknown pieces into the table; the library gets all of them at once.  Returns those too long to keep."""
        known, made = self.known, {}
        for piece in pieces if self.parts_words else ():
            text = piece.decode()
            word, sign = (text[:-1], text[-1]) if text[-1] in punctuation else (text, "")
            if word.isalpha() and (sign or not piece.islower()):
                made[piece] = word.encode().lower(), sign.encode()
        new = list((pieces.difference(made) | {part for parts in made.values() for part in parts if part}).difference(known))
        for piece, found in zip(new, self.tokenizer.encode_batch_fast([p.decode() for p in new], add_special_tokens=False)):
            known[piece] = array("I", found.ids).tobytes()
        for piece, (word, sign) in made.items():
            known[piece] = known[word] + known[sign] if sign else known[word]
        return [piece for piece in (*new, *made) if len(piece) > MAX_PIECE_BYTES]

    def encode_all(self, texts: list[bytes]) -> list[np.ndarray]:
        """Ids (unsigned, 32 bits) of some UTF-8 texts."""
        split = [text.split() for text in texts]
        new = set().union(*split).difference(self.known)
        if len(self.known) + len(new) > MAX_PIECES:
            self.known.clear()
            new = set().union(*split)
        long = self._learn(new)
        found = [np.frombuffer(b"".join(map(self.known.__getitem__, pieces)), "<u4") for pieces in split]
        for piece in set(long):
            del self.known[piece]
        return found


def kept_by_worker(name, make):
    """What ``make`` gives, kept between the tasks of this Python worker.

    Only the latest is kept, so the tables of one stage do not take memory from the next.
    """
    if name not in _kept:
        _kept.clear()
        _kept[name] = make()
    return _kept[name]


def piece_encoder(definition: str) -> PieceEncoder:
    """The encoder of this Python worker."""
    return kept_by_worker(("encoder", definition), lambda: PieceEncoder(definition))


def text_runs(values, max_rows: int = 512, max_bytes: int = 4_000_000):
    """Slices of an Arrow column of texts, each of bounded size, as lists of bytes (null: empty)."""
    run, size, begin = [], 0, 0
    for at, value in enumerate(values):
        text = value.as_py() or b""
        run.append(text)
        size += len(text)
        if len(run) >= max_rows or size >= max_bytes:
            yield begin, run
            run, size, begin = [], 0, at + 1
    if run:
        yield begin, run
