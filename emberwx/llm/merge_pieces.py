"""Encodes text as the pieces of a merge vocabulary, in varied ways that all decode to the same text.

Encoding starts from single characters and always makes the best possible merge next. With
dropout, a keyed hash decides for each candidate merge whether it is skipped, anew wherever a
word occurs, so a text has many encodings, and a seed always gives the same one. Text is cut
before each space that follows another character, where no piece can reach across. The
stretches of a portion of text advance together in numpy. Without dropout, equal stretches
have equal pieces, so a task remembers those that it has met.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberwx.llm.word_hashes import mix

SPACE = "▁"
STRETCH = re.compile(r" +[^ ]*")
#: No merge.
NONE = np.int32(2**31 - 1)
#: Characters encoded together, and the length from which a stretch is encoded alone.
PORTION, LONG = 1_000_000, 400
#: Stretches that a task remembers.
REMEMBERED = 400_000


class MergeVocabulary:
    """The pieces of a sentencepiece model file of the merge type with byte fallback."""

    def __init__(self, path: str):
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        kinds = type(model.pieces[0])
        usual = {p.piece: i for i, p in enumerate(model.pieces) if p.type in (kinds.NORMAL, kinds.USER_DEFINED)}
        scores = np.array([p.score for p in model.pieces])
        self.size = len(scores)
        self.usual = usual
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE}
        #: What each piece stands for in the decoded text.
        self.content = [p.piece.replace(SPACE, " ").encode() if p.type != kinds.BYTE else bytes([int(p.piece[3:5], 16)]) for p in model.pieces]
        # Characters get the number of their piece, or one beyond the pieces if they have none; those are written as bytes.
        self.character = np.arange(0x110000, dtype=np.int32) + self.size
        for piece, i in usual.items():
            if len(piece) == 1:
                self.character[ord(piece)] = i
        self.character[ord(" ")], self.character[ord(SPACE)] = self.character[ord(SPACE)], ord(SPACE) + self.size
        number = dict(usual)
        number.update({c: int(self.character[ord(c)]) for piece in usual for c in piece if c not in usual})
        pairs = [(number[p[:k]] << 32 | number[p[k:]], i) for p, i in usual.items() for k in range(1, len(p)) if p[:k] in number and p[k:] in number]
        self.pairs, self.merged = (np.array(c, np.int64) for c in zip(*sorted(pairs), strict=True))
        #: The order in which merges are made: by falling score.
        self.rank = np.unique(-scores, return_inverse=True)[1].astype(np.int32)

    def merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair of pieces makes, or -1."""
        keys = (left.astype(np.int64) << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.merged[at], -1)

    def decode(self, ids: list[int]) -> str:
        """The text that ids encode."""
        return b"".join([self.content[i] for i in ids])[1:].decode()

    def spell(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces as numbers of the vocabulary, with characters that it lacks as bytes, and how many each has become."""
        counts, missing = np.ones(len(codes), np.int64), np.flatnonzero(codes >= self.size)
        if not len(missing):
            return codes, counts
        spelled = [[self.bytes[b] for b in chr(c - self.size).encode("utf-8", "replace")] for c in codes[missing].tolist()]
        counts[missing] = [len(s) for s in spelled]
        whole = np.repeat(codes, counts)
        whole[np.repeat(codes >= self.size, counts)] = np.concatenate(spelled)
        return whole, counts


class Dropout:
    """Skips a share of the candidate merges, chosen by a hash of the key, the stretch's name, the place in it and the piece."""

    def __init__(self, share: float, key: int):
        self.limit, self.key = np.uint64(int(share * 2**63)), np.uint64(key & (2**63 - 1))

    def skips(self, stretch: np.ndarray, place: np.ndarray, piece: np.ndarray) -> np.ndarray:
        candidate = (place.astype(np.uint64) << np.uint64(32)) + piece.astype(np.uint64)
        return (mix(mix(stretch ^ self.key) + candidate) >> np.uint64(1)) < self.limit


def encode_long(codes: np.ndarray, name: np.uint64, vocabulary: MergeVocabulary, dropout: Dropout) -> np.ndarray:
    """The pieces of one stretch, with the candidate merges in a heap; suits stretches of any length."""
    ids, after, before = codes.tolist(), list(range(1, len(codes) + 1)), list(range(-1, len(codes) - 1))
    agenda: list[tuple[int, int, int, int, int]] = []

    def propose(places: np.ndarray, rights: np.ndarray) -> None:
        left, right = np.array([ids[i] for i in places], np.int64), np.array([ids[i] for i in rights], np.int64)
        pieces = vocabulary.merge(left, right)
        good = (pieces >= 0) & ~dropout.skips(np.full(len(pieces), name), places, pieces)
        for k in np.flatnonzero(good).tolist():
            heapq.heappush(agenda, (int(vocabulary.rank[pieces[k]]), int(places[k]), int(pieces[k]), int(left[k]), int(right[k])))

    propose(np.arange(len(ids) - 1), np.arange(1, len(ids)))
    while agenda:
        _, i, piece, left, right = heapq.heappop(agenda)
        j = after[i]
        if ids[i] != left or j >= len(ids) or ids[j] != right:
            continue
        ids[i], ids[j], after[i] = piece, -1, after[j]
        if after[i] < len(ids):
            before[after[i]] = i
        around = [(a, b) for a, b in ((before[i], i), (i, after[i])) if a >= 0 and b < len(ids)]
        if around:
            propose(*map(np.array, zip(*around, strict=True)))
    return np.array([i for i in ids if i >= 0])


def encode_together(codes: np.ndarray, lengths: np.ndarray, names: np.ndarray, vocabulary: MergeVocabulary, dropout: Dropout) -> np.ndarray:
    """The pieces of many stretches, one in each row, with -1 where a merge has left nothing.

    In each step every row makes its best merge, the leftmost of equal ones.
    """
    n, width = codes.shape
    ids = np.where(np.arange(width + 1) < lengths[:, None], np.pad(codes, [(0, 0), (0, 1)]), -1)
    after, before = np.tile(np.arange(1, width + 2), (n, 1)), np.tile(np.arange(-1, width), (n, 1))
    best, makes = np.full((n, width + 1), NONE), np.zeros((n, width + 1), np.int32)

    def propose(rows: np.ndarray, places: np.ndarray, rights: np.ndarray) -> None:
        left, right = ids[rows, places], ids[rows, rights]
        pieces = np.where(right >= 0, vocabulary.merge(left, np.maximum(right, 0)), -1)
        good = (pieces >= 0) & ~dropout.skips(names[rows], places, np.maximum(pieces, 0))
        best[rows, places], makes[rows, places] = np.where(good, vocabulary.rank[pieces], NONE), pieces

    rows, places = np.nonzero(ids[:, :-1] >= 0)
    propose(rows, places, places + 1)
    rows = np.arange(n)
    while len(rows):
        i = best[rows].argmin(axis=1)
        found = best[rows, i] != NONE
        rows, i = rows[found], i[found]
        j = after[rows, i]
        ids[rows, i] = makes[rows, i]
        ids[rows, j], best[rows, j] = -1, NONE
        end = after[rows, j]
        after[rows, i], before[rows, np.minimum(end, width)] = end, i
        propose(rows, i, np.minimum(end, width))
        inner = before[rows, i] >= 0
        propose(rows[inner], before[rows, i][inner], i[inner])
    return ids[:, :-1]


def encode_stretches(stretches: list[str], names: np.ndarray, vocabulary: MergeVocabulary, dropout: Dropout) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pieces, and where those of each stretch begin and how many they are; dropout is drawn independently for each name."""
    lengths = np.array([len(s) for s in stretches])
    codes = vocabulary.character[np.frombuffer("".join(stretches).encode("utf-32-le"), np.uint32)]
    starts = np.concatenate([[0], np.cumsum(lengths)]).astype(int)
    pieces, counts, turns = [codes[:0]], np.zeros(len(stretches), np.int64), [np.zeros(0, np.int64)]
    order = np.argsort(lengths, kind="stable")
    bounds = [0, 4, 8, 12, 16, 24, 48, 100, LONG]
    for shorter, size in zip(bounds, bounds[1:]):
        some = order[np.searchsorted(lengths[order], shorter, "right") : np.searchsorted(lengths[order], size, "right")]
        for part in np.array_split(some, len(some) * size // 2_000_000 + 1) if len(some) else []:
            at = np.minimum(starts[part][:, None] + np.arange(size), len(codes) - 1)
            ids = encode_together(codes[at], lengths[part], names[part], vocabulary, dropout)
            counts[part] = (ids >= 0).sum(axis=1)
            pieces.append(ids[ids >= 0])
            turns.append(part)
    for k in order[np.searchsorted(lengths[order], LONG, "right") :].tolist():
        pieces.append(encode_long(codes[starts[k] : starts[k + 1]], names[k], vocabulary, dropout))
        counts[k] = len(pieces[-1])
        turns.append(np.array([k]))
    spelled, sizes = vocabulary.spell(np.concatenate(pieces))
    turn, ends = np.concatenate(turns), np.concatenate([[0], np.cumsum(sizes)])
    last = np.cumsum(counts[turn])
    begin = np.zeros(len(stretches), np.int64)
    begin[turn] = ends[last - counts[turn]]
    counts[turn] = ends[last] - begin[turn]
    return spelled, begin, counts


class Numbers(dict):
    """Numbers stretches as they first occur; new gets each of them."""

    def __init__(self):
        self.new: list[str] = []

    def __missing__(self, stretch: str) -> int:
        self.new.append(stretch)
        self[stretch] = number = len(self)
        return number


class Encoder:
    """Encodes whole texts; without dropout, a stretch that was met before isn't encoded again while it is remembered."""

    def __init__(self, path: str, dropout: float = 0.0, seed: int = 0):
        self.vocabulary, self.dropout = MergeVocabulary(path), Dropout(dropout, seed)
        self._forget()

    def _forget(self) -> None:
        self.numbers = Numbers()
        self.pieces, self.begin, self.counts = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _learn(self) -> None:
        """Encode the stretches that were numbered since the last call."""
        new = self.numbers.new
        if new:
            pieces, begin, counts = encode_stretches(new, np.zeros(len(new), np.uint64), self.vocabulary, self.dropout)
            self.begin, self.counts = np.append(self.begin, begin + len(self.pieces)), np.append(self.counts, counts)
            self.pieces = np.append(self.pieces, pieces.astype(np.int32))
            new.clear()

    def encode(self, texts: list[str], keys: list[int]) -> Iterator[np.ndarray]:
        """The pieces of each text; a text's 64-bit key and the places of its stretches decide which merges dropout skips."""
        first, size = 0, 0
        for k, text in enumerate(texts):
            size += len(text)
            if size > PORTION or k == len(texts) - 1:
                yield from self._portion(texts[first : k + 1], keys[first : k + 1])
                first, size = k + 1, 0

    def _portion(self, texts: list[str], keys: list[int]) -> Iterator[np.ndarray]:
        inside = [STRETCH.findall(" " + t) if t else [] for t in texts]
        sizes = np.array([len(own) for own in inside])
        stretches = list(chain.from_iterable(inside))
        if not stretches:
            return iter([np.zeros(0, np.int32)] * len(texts))
        if self.dropout.limit:
            places = np.arange(len(stretches)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            names = np.repeat(mix(np.array(keys, np.int64).astype(np.uint64)), sizes) + places.astype(np.uint64)
            pieces, begin, counts = encode_stretches(stretches, names, self.vocabulary, self.dropout)
        else:
            if len(self.numbers) > REMEMBERED:
                self._forget()
            used = np.fromiter(map(self.numbers.__getitem__, stretches), np.int64, len(stretches))
            self._learn()
            pieces, begin, counts = self.pieces, self.begin[used], self.counts[used]
        last = np.cumsum(counts)
        whole = pieces[np.repeat(begin - last + counts, counts) + np.arange(counts.sum())].astype(np.int32)
        ends = np.concatenate([[0], last])[np.cumsum(sizes)]
        return iter(np.split(whole, ends[:-1]))


def encode_pieces(docs: DataFrame, model: str, id: str = "doc_id", text: str = "text", dropout: float = 0.1, seed: int = 0) -> DataFrame:
    """One row for each document: the id, pieces (their numbers in the model), and lossless.

    model is the path of a sentencepiece merge model with byte fallback that every executor
    can read. dropout is the share of candidate merges that are skipped; with 0 the pieces
    are those of the model's own encoder. The seed, the id and a word's place in the text
    decide which merges are skipped, so each occurrence of a word is drawn on its own, and
    another seed gives another encoding of the corpus.
    lossless tells that the pieces decode to exactly the text, which holds for every text.
    NULL and empty texts have no pieces. Repeated rows are encoded alike. Other columns of
    docs are ignored.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(model, dropout, seed)
        content = encoder.vocabulary.content
        for batch in batches:
            for first in range(0, len(batch), 500):
                some = batch.slice(first, 500)
                texts = [t or "" for t in some.column(1).to_pylist()]
                found = list(encoder.encode(texts, some.column(2).to_pylist()))
                same = [b"".join(map(content.__getitem__, f.tolist()))[1:] == t.encode() for f, t in zip(found, texts, strict=True)]
                offsets = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
                yield pa.RecordBatch.from_arrays([some.column(0), pa.ListArray.from_arrays(offsets, np.concatenate(found)), pa.array(same)], names=[id, "pieces", "lossless"])

    kind = docs.schema[id].dataType.simpleString()
    return docs.select(id, text, F.xxhash64(id).alias("key")).mapInArrow(encode, f"`{id}` {kind}, pieces array<int>, lossless boolean")


def decode_pieces(encoded: DataFrame, model: str, id: str = "doc_id", pieces: str = "pieces") -> DataFrame:
    """One row for each row of encoded: the id and the text that its pieces stand for; NULL pieces give an empty text."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = MergeVocabulary(model)
        for batch in batches:
            texts = [vocabulary.decode(ids or []) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=[id, "text"])

    return encoded.select(id, pieces).mapInArrow(decode, f"`{id}` {encoded.schema[id].dataType.simpleString()}, text string")
