"""SentencePiece BPE encoding as a stream, and decoding.

The best segmentation of a text is searched from left to right, keeping for
each boundary the one before it. Only boundaries within the longest piece's
length can still be extended. As soon as the paths back from all of them meet
in one boundary, the ids up to it are certain and leave the window, so memory
does not grow with the text.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cdcmart.llm.bpe import Merges

SPACE = "▁"
#: Ways to cut a text where no piece reaches across, finest first: quickly into chunks, and these into units.
CHUNKS = [re.compile(rf"{SPACE}*[^{SPACE}]+|{SPACE}+"), re.compile("(?s).+")]
UNITS = [regex.compile(rf"{SPACE}*(?:\p{{L}}+|[^{SPACE}\p{{L}}]+)|{SPACE}+"), *CHUNKS]
#: Chunks and units kept with their ids by a worker, and their longest length.
KEPT, KEPT_LENGTH = 300_000, 64
#: Characters read at once, and searched between two looks for a certain boundary.
BLOCK = 256
#: Rows returned at once, which bounds the memory their ids take.
ROWS = 1024


class PieceCodec(dict):
    """Maps a chunk of text, with spaces written as U+2581, to its ids as 32-bit integers."""

    def __init__(self, model_file: str):
        super().__init__()
        self.units: dict[str, bytes] = {}
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        self.ids = {model.id_to_piece(i): i for i in ids
                    if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        scores = sorted({model.get_score(i) for i in self.ids.values()}, reverse=True)
        place = {score: n for n, score in enumerate(scores)}
        self.merges = Merges({p: place[model.get_score(i)] for p, i in self.ids.items() if len(p) > 1},
                             [p for p in self.ids if len(p) == 1])
        self.window = max(map(len, self.ids))
        self.chunk, self.unit = (next(u for u in units if all(map(u.fullmatch, self.ids))) for units in (CHUNKS, UNITS))
        self.data = [b""] * len(ids)
        for piece, i in self.ids.items():
            self.data[i] = piece.replace(SPACE, " ").encode()
        for b, i in enumerate(self.byte_ids):
            self.data[i] = bytes([b])

    def piece_ids(self, piece: str) -> list[int]:
        """The id of a piece, or those of its bytes if the vocabulary lacks it."""
        return [self.ids[piece]] if piece in self.ids else [self.byte_ids[b] for b in piece.encode()]

    def _path(self, last: list[str], end: int) -> list[int]:
        """Ids of the pieces on the path back from a boundary."""
        path = []
        while end:
            path.append(last[end])
            end -= len(last[end])
        return [i for piece in reversed(path) for i in self.piece_ids(piece)]

    def stream(self, text: str) -> Iterator[list[int]]:
        """The ids of ``text`` in lists, each given out once no later character can change it."""
        held, last, gone = text[:BLOCK], [""], 0
        found = self.merges.pieces.iter(held)
        for read in range(BLOCK, len(text), BLOCK):
            self.merges.extend(last, held, found, gone)
            alive = set(range(len(held) - self.window, len(held) + 1))
            while len(alive) > 1:
                end = max(alive)
                alive.remove(end)
                alive.add(end - len(last[end]))
            # The last certain piece stays in the window: the next one must fit to it.
            sure = alive.pop()
            sure -= len(last[sure])
            yield self._path(last, sure)
            more = text[read:read + BLOCK]
            held, last, gone = held[sure:] + more, ["", *last[sure + 1:]], gone + sure
            found.set(more, False)
        self.merges.extend(last, held, found, gone)
        yield self._path(last, len(held))

    def __missing__(self, chunk: str) -> bytes:
        units = self.units
        parts = []
        for unit in self.unit.findall(chunk):
            ids = units.get(unit)
            if ids is None:
                ids = b"".join(array("i", part).tobytes() for part in self.stream(unit))
                if len(unit) <= KEPT_LENGTH:
                    if len(units) >= KEPT:
                        units.clear()
                    units[unit] = ids
            parts.append(ids)
        ids = b"".join(parts)
        if len(chunk) <= KEPT_LENGTH:
            if len(self) >= KEPT:
                self.clear()
            self[chunk] = ids
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a text, without begin or end marks; none for null or empty."""
        if not text:
            return np.empty(0, np.int32)
        chunks = self.chunk.findall(SPACE + text.replace(" ", SPACE))
        return np.frombuffer(b"".join(map(self.__getitem__, chunks)), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids. U+2581 comes back as a space; every other text that was encoded is unchanged."""
        return b"".join(map(self.data.__getitem__, ids.tolist())).decode("utf-8", "replace").removeprefix(" ")


@lru_cache(maxsize=2)
def piece_codec(model_file: str) -> PieceCodec:
    """The codec of a model file, loaded once by each worker."""
    return PieceCodec(model_file)


def _sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, batch.num_rows, ROWS):
            yield batch.slice(i, ROWS)


def encoded(docs: DataFrame, model_file: str) -> DataFrame:
    """``docs`` with its text replaced by ids (array of int), n_ids and round_trip.

    ``model_file`` is a SentencePiece BPE model without text normalization,
    readable under this path by every worker. round_trip tells whether
    decoding gives the text back; it fails only for texts that hold U+2581.
    Null and empty texts have no ids, and true there. Every input row gives
    one row; columns of ``docs`` that have one of the three names are replaced.
    """
    kept = [c for c in docs.columns if c.lower() not in ("text", "ids", "n_ids", "round_trip")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(model_file)
        for part in _sliced(batches):
            texts = part.column("text").to_pylist()
            ids = [codec.encode(t) for t in texts]
            sizes = np.array([len(i) for i in ids], np.int32)
            ends = np.concatenate(([0], np.cumsum(sizes, dtype=np.int32))).astype(np.int32)
            same = [codec.decode(i) == (t or "") for t, i in zip(texts, ids, strict=True)]
            yield pa.RecordBatch.from_arrays([
                *[part.column(c) for c in kept],
                pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*ids, np.empty(0, np.int32)]))),
                pa.array(sizes), pa.array(same, pa.bool_())], [*kept, "ids", "n_ids", "round_trip"])

    source = docs.select(*kept, "text")
    schema = source.drop("text").schema.add("ids", T.ArrayType(T.IntegerType())).add("n_ids", T.IntegerType())
    return source.mapInArrow(encode, schema.add("round_trip", T.BooleanType()))


def decoded(encoded_docs: DataFrame, model_file: str) -> DataFrame:
    """``encoded_docs`` with its ids replaced by the text they stand for; null ids give a null text."""
    kept = [c for c in encoded_docs.columns if c.lower() not in ("ids", "text")]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(model_file)
        for part in _sliced(batches):
            ids = part.column("ids").to_pylist()
            texts = [None if i is None else codec.decode(np.array(i, np.int32)) for i in ids]
            yield pa.RecordBatch.from_arrays([*[part.column(c) for c in kept], pa.array(texts, pa.string())], [*kept, "text"])

    source = encoded_docs.select(*kept, "ids")
    return source.mapInArrow(decode, source.drop("ids").schema.add("text", T.StringType()))
