"""Byte-level BPE: encoding by a segment tree over pair ranks, and decoding."""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from healthloom.llm.pieces import kept_by_worker, text_runs

MAX_PIECES = 600_000
MAX_PIECE_LENGTH = 40

# White space as Unicode defines it; Python's own \s has four control characters more.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_STRETCHES = regex.compile(rf" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
_PIECES = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+")

_NONE = 1 << 60


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, the others for the letters from U+0100 on.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(others)) for b in range(256)]


class ByteBPE:
    """Encoder and decoder of a byte-level BPE tokenizer's JSON definition."""

    def __init__(self, definition: str):
        given = json.loads(definition)
        vocabulary, letters = given["model"]["vocab"], byte_letters()
        self.first = [vocabulary[c] for c in letters]
        self.merges, self.made = {}, []
        for pair in given["model"]["merges"]:
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.merges[vocabulary[left], vocabulary[right]] = len(self.made)
            self.made.append(vocabulary[left + right])
        byte_of = {c: b for b, c in enumerate(letters)}
        added = {t["content"]: t["id"] for t in given.get("added_tokens", [])}
        self.bytes = [b""] * (1 + max([*vocabulary.values(), *added.values()]))
        for token, i in vocabulary.items():
            self.bytes[i] = bytes(map(byte_of.__getitem__, token)) if token not in added else token.encode()
        for token, i in added.items():
            self.bytes[i] = token.encode()
        self.added = {token: np.array([i], "<i4").tobytes() for token, i in added.items()}
        self.splitter = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        self.known: dict[str, bytes] = dict(self.added)
        self.no_id, self.made_ids = len(self.bytes), np.array(self.made)
        pairs = np.array([left * (self.no_id + 1) + right for left, right in self.merges])
        self.pair_ranks = np.argsort(pairs)
        self.pairs = pairs[self.pair_ranks]

    def merge(self, piece: bytes) -> list[int]:
        """Ids of one piece.

        Leaf i of the tree holds rank * size + i for the pair that starts at
        place i, so the root always names the leftmost pair of lowest rank.
        A merge changes three leaves; each is carried up in logarithmic time.
        """
        ids = [self.first[b] for b in piece]
        count = len(ids)
        if count < 2:
            return ids
        rank, size = self.merges.get, 1 << (count - 1).bit_length()
        tree = [_NONE] * (2 * size)
        for i in range(count - 1):
            if (r := rank((ids[i], ids[i + 1]))) is not None:
                tree[size + i] = r * size + i
        for i in range(size - 1, 0, -1):
            a, b = tree[2 * i], tree[2 * i + 1]
            tree[i] = a if a < b else b
        after, before = list(range(1, count + 1)), list(range(-1, count - 1))

        def put(place: int, value: int) -> None:
            node = size + place
            tree[node] = value
            while node > 1:
                a, b = tree[node], tree[node ^ 1]
                node >>= 1
                least = a if a < b else b
                if tree[node] == least:
                    return
                tree[node] = least

        def pair(place: int, other: int) -> int:
            r = rank((ids[place], ids[other]))
            return _NONE if r is None else r * size + place

        while (lowest := tree[1]) != _NONE:
            i = lowest % size
            gone = after[i]
            ids[i], ids[gone] = self.made[lowest // size], -1
            after[i] = following = after[gone]
            put(gone, _NONE)
            if following < count:
                before[following] = i
                put(i, pair(i, following))
            else:
                put(i, _NONE)
            if before[i] >= 0:
                put(before[i], pair(before[i], i))
        return [i for i in ids if i >= 0]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of pairs of ids; ``_NONE`` where they do not merge."""
        pairs = left * (self.no_id + 1) + right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.pair_ranks[at], _NONE)

    def merge_short(self, pieces: list[bytes], size: int) -> list[bytes]:
        """Packed ids of pieces of up to ``size`` - 2 bytes: the trees of all pieces are merged step by step together.

        Row by row as in ``merge``, with an empty place before and behind the bytes of each piece.
        """
        lengths = np.array(list(map(len, pieces)))
        ids = np.full((len(pieces), size), self.no_id)
        ids[:, 1:][np.arange(size - 1) < lengths[:, None]] = np.array(self.first)[np.frombuffer(b"".join(pieces), np.uint8)]
        after, before = (np.tile(np.arange(size) + step, (len(pieces), 1)) for step in (1, -1))
        tree = np.full((len(pieces), 2 * size), _NONE)

        def leaf(ranks, places):
            return np.where(ranks == _NONE, _NONE, ranks * size + places)

        tree[:, size:-1] = leaf(self._rank(ids[:, :-1], ids[:, 1:]), np.arange(size - 1))
        for level in range(size - 1, 0, -1):
            tree[:, level] = np.minimum(tree[:, 2 * level], tree[:, 2 * level + 1])
        rows = np.flatnonzero(tree[:, 1] != _NONE)
        while len(rows):
            lowest = tree[rows, 1]
            at = lowest % size
            gone, previous = after[rows, at], before[rows, at]
            following = after[rows, gone]
            ids[rows, at], ids[rows, gone] = self.made_ids[lowest // size], self.no_id
            after[rows, at], before[rows, following] = following, at
            tree[rows, size + gone] = _NONE
            tree[rows, size + at] = leaf(self._rank(ids[rows, at], ids[rows, following]), at)
            tree[rows, size + previous] = leaf(self._rank(ids[rows, previous], ids[rows, at]), previous)
            for node in (size + gone, size + at, size + previous):
                while node[0] > 1:
                    node = node >> 1
                    tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
            rows = rows[tree[rows, 1] != _NONE]
        left = ids != self.no_id
        packed, ends = ids[left].astype("<i4").tobytes(), 4 * np.cumsum(left.sum(axis=1))
        return [packed[begin:end] for begin, end in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def _learn(self, stretches: set[str]) -> list[str]:
        """Enter unknown stretches of text into the table; returns entries too long to keep.

        The pieces of stretches repeat in others (``door`` in ``door.``), so both are kept.
        """
        split = {stretch: _PIECES.findall(stretch) for stretch in stretches}
        pieces = list(set().union(*split.values()).difference(self.known))
        coded = [piece.encode() for piece in pieces]
        smallest = 0
        for size in (8, 16, 32, 64):
            some = [i for i, piece in enumerate(coded) if smallest < len(piece) <= size - 2]
            if some:
                self.known.update(zip([pieces[i] for i in some], self.merge_short([coded[i] for i in some], size)))
            smallest = size - 2
        for piece, code in zip(pieces, coded):
            if len(code) > smallest:
                self.known[piece] = np.array(self.merge(code), "<i4").tobytes()
        for stretch, parts in split.items():
            self.known[stretch] = b"".join([self.known[part] for part in parts])
        return [text for text in {*stretches, *pieces} if len(text) > MAX_PIECE_LENGTH]

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of some texts; added tokens that stand in them keep their own id."""
        split = [[stretch for i, part in enumerate(self.splitter.split(text) if self.splitter else [text])
                  for stretch in ([part] if i % 2 else _STRETCHES.findall(part))] for text in texts]
        new = set().union(*split).difference(self.known)
        if len(self.known) + len(new) > MAX_PIECES:
            self.known = dict(self.added)
            new = set().union(*split).difference(self.known)
        long = self._learn(new)
        found = [np.frombuffer(b"".join(map(self.known.__getitem__, parts)), "<i4") for parts in split]
        for text in long:
            del self.known[text]
        return found

    def decode(self, ids) -> str:
        """The text of ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")


def codec(definition: str) -> ByteBPE:
    """The codec of this Python worker."""
    return kept_by_worker(("codec", definition), lambda: ByteBPE(definition))


def encode_and_decode(docs: DataFrame, definition: str, text: str = "text") -> DataFrame:
    """Replace the text of documents by ``ids`` (its token ids) and ``decoded`` (the text that these ids give).

    A null text counts as empty and gives no ids.  All other columns stay as
    they are, but for any that bear the new names.
    """
    others = [c for c in docs.columns if c not in (text, "ids", "decoded")]
    given = docs.select(*others, F.col(text).cast("binary").alias("_text"))
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def encode(batches):
        bpe = codec(shared.value)
        for batch in batches:
            for begin, run in text_runs(batch.column(batch.num_columns - 1)):
                found = bpe.encode_all([t.decode() for t in run])
                ends = np.cumsum([0, *map(len, found)])
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(found)))
                texts = pa.array([bpe.decode(i.tolist()) for i in found], pa.string())
                part = batch.slice(begin, len(run))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], ids, texts],
                                                 [*batch.schema.names[:-1], "ids", "decoded"])

    fields = StructType([*given.schema.fields[:-1], StructField("ids", ArrayType(IntegerType())),
                         StructField("decoded", StringType())])
    return given.mapInArrow(encode, fields)
