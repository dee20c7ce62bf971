"""SentencePiece encoding and decoding with a suffix array.

A batch's distinct words are joined into one text whose suffixes are sorted.
Binary search gives every piece of the vocabulary the range of suffixes that
start with it, that is, all its occurrences at once. Sorted by position, they
are the edges of a lattice over each word, which is then relaxed as the model
ranks its pieces: the best edge that joins two neighbouring parts replaces
them, until none is left. This gives the segmentation of the library.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2

from cirrus.llm.chunks import tokenizer_path
from cirrus.llm.merging import NEVER, merge_parts
from cirrus.llm.texts import Numbering, documents, slices, spans

SPACE = "▁"  # stands for a space in pieces
# Words whose pieces a worker keeps; beyond that it starts again.
KEPT_WORDS = 150_000
# Bytes of text that are encoded at once.
ENCODED_TEXT = 1 << 20
# Distinct words whose suffixes are sorted together.
BATCH_WORDS = 20_000
# A word with the spaces in front of it: no piece has a space behind another sign.
_WORD = re.compile(r" +[^ ]*|[^ ]+")
# Code that follows every word of the joined text; no character has it.
_END = 0x110000
# Bits of an edge's number that hold its length.
_LENGTH_BITS = 6


@dataclass
class Pieces:
    """A byte-pair piece vocabulary: the pieces that text can match, their ranks, and the ids of single bytes."""

    codes: np.ndarray  # one row of character codes per piece, filled up with -1
    ids: np.ndarray
    ranks: np.ndarray
    byte_ids: np.ndarray | None
    unknown: int
    spelled: list[bytes]  # what each id decodes to


def load_pieces(path: str) -> Pieces:
    """Read a model file of the byte-pair kind that leaves texts as they are."""
    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as f:
        model.ParseFromString(f.read())
    rules, trained = model.normalizer_spec, model.trainer_spec
    if trained.model_type != trained.BPE or rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix:
        raise ValueError(f"{path}: only byte-pair models without normalisation are supported")
    kind = model.SentencePiece
    plain = [(i, p.piece, p.score) for i, p in enumerate(model.pieces) if p.type in (kind.NORMAL, kind.USER_DEFINED)]
    if any(SPACE in p.lstrip(SPACE) for _, p, _ in plain):
        raise ValueError(f"{path}: pieces that span words are not supported")
    longest = max(len(p) for _, p, _ in plain)
    if 2 * longest >= 1 << _LENGTH_BITS:
        raise ValueError(f"{path}: a piece of {longest} characters is too long")
    codes = np.full((len(plain), longest), -1, np.int64)
    for row, (_, piece, _) in zip(codes, plain):
        row[: len(piece)] = list(map(ord, piece))
    values = {int(p.piece[3:-1], 16): i for i, p in enumerate(model.pieces) if p.type == kind.BYTE}
    spelled = [p.piece.replace(SPACE, " ").encode() if p.type in (kind.NORMAL, kind.USER_DEFINED) else b"" for p in model.pieces]
    for value, i in values.items():
        spelled[i] = bytes([value])
    return Pieces(
        codes,
        np.array([i for i, _, _ in plain]),
        np.unique([-s for _, _, s in plain], return_inverse=True)[1],
        np.array([values[b] for b in range(256)]) if len(values) == 256 else None,
        trained.unk_id,
        spelled,
    )


def suffix_array(codes: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``codes`` sorted by the ``depth`` or more codes from there on (prefix doubling)."""
    seen = np.zeros(_END + 1, np.int64)
    seen[codes] = 1
    rank = np.cumsum(seen)[codes]  # few distinct codes: several fit into the first key
    bits = int(rank.max()).bit_length()
    known = max(1, 62 // bits)
    padded = np.append(rank, np.zeros(known, np.int64))
    key = np.zeros(len(codes), np.int64)
    for k in range(known):
        key = key << bits | padded[k : k + len(codes)]
    while True:
        order = np.argsort(key)
        if known >= depth:
            return order
        rank = np.empty(len(key), np.int64)
        rank[order] = np.cumsum(np.r_[0, np.diff(key[order]) != 0])
        later = np.zeros(len(rank), np.int64)
        later[:-known] = rank[known:] + 1
        key, known = rank << 32 | later, 2 * known


def occurrences(codes: np.ndarray, order: np.ndarray, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Range in the suffix array of the suffixes that start with each piece, narrowed one code at a time."""
    low, high = np.zeros(len(pieces), np.int64), np.full(len(pieces), len(order))
    for k in range(pieces.shape[1]):
        at = np.flatnonzero((pieces[:, k] >= 0) & (low < high))
        for side in (0, 1):  # the first suffix whose code k is not below, and the first above, the piece's
            a, b = low[at].copy(), high[at].copy()
            while (a < b).any():
                middle = (a + b) >> 1
                place = order[np.minimum(middle, len(order) - 1)] + k
                code = np.where(place < len(codes), codes[np.minimum(place, len(codes) - 1)], -1)
                below = (code < pieces[at, k] + side) & (a < b)
                a, b = np.where(below, middle + 1, a), np.where(below, b, np.minimum(middle, b))
            if side:
                high[at] = a
            else:
                first = a
        low[at] = first
    return low, high


def segment(words: list[str], pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all (not empty) words, one after another, and how many each has."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    starts = np.cumsum(sizes) - sizes + np.arange(len(sizes))
    places = spans(starts, sizes)
    codes = np.full(len(letters) + len(words), _END, np.int64)
    codes[places] = letters
    order = suffix_array(codes, pieces.codes.shape[1])
    low, high = occurrences(codes, order, pieces.codes)
    # An edge's number holds where it starts and how long it is.
    length = (pieces.codes >= 0).sum(axis=1)
    edges = order[spans(low, high - low)] << _LENGTH_BITS | np.repeat(length, high - low)
    owner = np.repeat(np.arange(len(low)), high - low)
    by_place = np.argsort(edges)
    edges, owner = edges[by_place], owner[by_place]

    def find(edge: np.ndarray) -> np.ndarray:
        """The piece on each edge, or -1."""
        if not len(edges):
            return np.full(len(edge), -1)
        at = np.minimum(np.searchsorted(edges, edge), len(edges) - 1)
        return np.where(edges[at] == edge, owner[at], -1)

    def join(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        edge = left + (right & ((1 << _LENGTH_BITS) - 1))
        piece = find(edge)
        return np.where(piece >= 0, pieces.ranks[piece], NEVER), edge

    parts, counts = merge_parts(places << _LENGTH_BITS | 1, sizes, join)
    piece = find(parts)
    ids = np.where(piece >= 0, pieces.ids[piece], pieces.unknown)
    lost = np.flatnonzero(piece < 0)
    if not len(lost) or pieces.byte_ids is None:
        return ids, counts
    # A character without a piece is spelled in bytes.
    spelled = [chr(c).encode("utf-8", "surrogatepass") for c in codes[parts[lost] >> _LENGTH_BITS].tolist()]
    width = np.ones(len(ids), np.int64)
    width[lost] = list(map(len, spelled))
    upto = np.r_[0, np.cumsum(width)]
    out = np.repeat(ids, width)
    out[spans(upto[lost], width[lost])] = pieces.byte_ids[np.frombuffer(b"".join(spelled), np.uint8)]
    ends = np.cumsum(counts)
    return out, upto[ends] - upto[ends - counts]


class WordPieces:
    """Piece ids of distinct words, found once each."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self.clear()

    def clear(self) -> None:
        self.numbers = Numbering()
        self.ids, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts, one after another, and how many each has."""
        if len(self.sizes) > KEPT_WORDS:
            self.clear()
        found: list[int] = []
        counts = []
        for text in texts:
            before = len(found)
            if text:
                text = text.replace(SPACE, " ")
                if "  " in text or text[0] == " ":
                    # Names with a leading space stand as they are, the others follow one space.
                    found += [self.numbers[w[1:] if w[1:2] not in ("", " ") else w] for w in _WORD.findall(" " + text)]
                else:
                    found += map(self.numbers.__getitem__, text.split(" "))
            counts.append(len(found) - before)
        fresh = self.numbers.names[len(self.sizes) :]
        for i in range(0, len(fresh), BATCH_WORDS):
            words = [(w if w[:1] == " " else " " + w).replace(" ", SPACE) for w in fresh[i : i + BATCH_WORDS]]
            ids, sizes = segment(words, self.pieces)
            self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
            self.sizes = np.concatenate([self.sizes, sizes])
        at = np.array(found, np.int64)
        upto = np.r_[0, np.cumsum(self.sizes[at])]
        ends = np.cumsum(counts, dtype=np.int64)
        starts = np.cumsum(self.sizes) - self.sizes
        return self.ids[spans(starts[at], self.sizes[at])], upto[ends] - upto[ends - np.array(counts, np.int64)]


def decode(ids: np.ndarray, counts: np.ndarray, pieces: Pieces) -> list[str]:
    """The texts that runs of ``counts`` piece ids spell."""
    sizes = np.fromiter(map(len, pieces.spelled), np.int64, len(pieces.spelled))
    starts = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"".join(pieces.spelled), np.uint8)[spans(starts[ids], sizes[ids])].tobytes()
    upto = np.r_[0, np.cumsum(sizes[ids])]
    ends = np.cumsum(counts)
    return [data[upto[e - n] + 1 : upto[e]].decode("utf-8", "replace") for e, n in zip(ends.tolist(), counts.tolist())]


def encode_pieces(docs: DataFrame, pieces: Pieces, check: bool = True) -> DataFrame:
    """``docs`` with ``piece_ids`` of the whole ``text`` and, to ``check`` them, ``restored``: whether decoding gives the text back.

    A NULL or empty text has no pieces and counts as restored. A text that holds
    the sign U+2581 itself is not restored, since pieces write spaces with it.
    Other columns are returned as they are; columns of the added names are replaced.
    """
    added = [T.StructField("piece_ids", T.ArrayType(T.IntegerType())), T.StructField("restored", T.BooleanType())][: 1 + check]
    names = [f.name for f in added]
    kept = docs.drop(*names)
    # A Python worker keeps the broadcast object, and with it the words it has met, from task to task.
    shared = docs.sparkSession.sparkContext.broadcast(WordPieces(pieces))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shared.value
        for batch in slices(batches, size=ENCODED_TEXT):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            ids, counts = words.encode(texts)
            found = [pa.ListArray.from_arrays(np.r_[0, np.cumsum(counts)].astype(np.int32), pa.array(ids, pa.int32()))]
            if check:
                found.append(pa.array([a == b for a, b in zip(texts, decode(ids, counts, words.pieces))], pa.bool_()))
            yield pa.RecordBatch.from_arrays([*batch.columns, *found], names=[*batch.schema.names, *names])

    return kept.mapInArrow(encode, T.StructType([*kept.schema.fields, *added]))


def document_pieces(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Piece ids of every document, and whether they decode to its text."""
    pieces = load_pieces(model or tokenizer_path("piece_bpe_32k.model"))
    encoded = encode_pieces(documents(spark, data_dir).select("doc_id", "text"), pieces)
    return encoded.select("doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids", "restored")
