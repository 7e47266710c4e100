"""SentencePiece ids of whole texts, and texts from ids.

A text is cut before every run of spaces: such a run, which the model sees as markers, and
the word after it form one chunk.  When no piece of the model has a marker after another
character, no piece reaches from one chunk into the next, so the ids of a text are those of
its chunks.  Each worker keeps a table of distinct chunks, encodes a chunk when it first
meets it, and joins the ids back by position.  Models without that property, and texts that
hold the marker itself, are encoded whole.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from marquee.llm.chunk_table import ChunkTable
from marquee.llm.text import hash_ranges, segments, text_bytes, text_groups, text_starts

MODEL = "piece_bpe_32k.model"
MARKER = "▁"
TEXT_BYTES = 4 << 20  # texts that are encoded together
SPACES = np.arange(256) == 0x20


def model_path(folder: str | None = None) -> str:
    """The model's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL)


class PieceCodec:
    """Encodes and decodes batches of texts as the model does, without begin and end ids."""

    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.marker = self.model.piece_to_id(MARKER)
        self.by_chunk = self._parts_at_spaces(pieces)
        self.table = ChunkTable(self._encode_chunks)
        # Plain pieces stand for their own text; others are left to the model.
        plain = [not (self.model.is_byte(i) or self.model.is_control(i) or self.model.is_unknown(i)) for i in range(len(pieces))]
        ascii_bytes = {i: chr(int(p[3:5], 16)) for i, p in enumerate(pieces) if self.model.is_byte(i) and int(p[3:5], 16) < 128}
        self.plain = np.array([ok or i in ascii_bytes for i, ok in enumerate(plain)])
        self.spelled = pa.array([ascii_bytes.get(i, p.replace(MARKER, " ") if plain[i] else "") for i, p in enumerate(pieces)], pa.large_string())
        sample = self.model.encode("a b")
        self.by_piece = self.model.decode(sample) == "a b" and pieces[sample[0]].startswith(MARKER)

    def _parts_at_spaces(self, pieces: list[str]) -> bool:
        """Whether the ids of a text are those of its chunks."""
        if any(MARKER in p.lstrip(MARKER) for p in pieces) or self.model.is_unknown(self.marker):
            return False
        if not any(map(self.model.is_byte, range(len(pieces)))):
            return False  # neighbouring unknown characters would share an id
        parts = self._encode_chunks([" ab", "   cd,", " \n\x01é", "  "])
        return array("I", self.model.encode("ab   cd, \n\x01é  ")).tobytes() == b"".join(parts)

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        """The model puts a marker before each text, which stands for the chunk's first space."""
        alone = array("I", [self.marker]).tobytes()
        encoded = self.model.encode([c[1:] for c in chunks], num_threads=1)
        return [array("I", ids).tobytes() if len(c) > 1 else alone for c, ids in zip(chunks, encoded, strict=True)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and where those of each text begin (one more entry than texts)."""
        data, offsets = text_bytes(texts)
        parts, sizes = [np.zeros(0, np.uint32)], [np.zeros(1, np.int64)]
        for a, b in text_groups(offsets, TEXT_BYTES):
            raw, at = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
            if self.by_chunk and MARKER.encode() not in raw.tobytes():
                ids, size = self._by_chunk(raw, at)
            else:
                found = [array("I", ids).tobytes() for ids in self.model.encode(texts.slice(a, b - a).to_pylist(), num_threads=1)]
                ids, size = np.frombuffer(b"".join(found), np.uint32), np.array([len(f) // 4 for f in found])
            parts.append(ids)
            sizes.append(size)
        return np.concatenate(parts), np.cumsum(np.concatenate(sizes))

    def _by_chunk(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # Every text that is not empty gets the space that the model puts before it.
        filled = np.diff(offsets) > 0
        raw = np.insert(data, offsets[:-1][filled], 0x20)
        starts = offsets + np.concatenate([[0], np.cumsum(filled)])
        parts, sizes, places = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for a, b in segments(raw, SPACES):
            part, first = raw[a:b], text_starts(starts, a, b)
            space = part == 0x20
            begin = space.copy()
            begin[1:] &= ~space[:-1]
            begin = np.flatnonzero(begin | first[:-1])
            end = np.append(begin[1:], b - a)
            ids, size = self.table.look_up(hash_ranges(part, begin, end, exact=True), part, begin, end)
            parts.append(ids)
            sizes.append(size)
            places.append(begin + a)
        before = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
        return np.concatenate(parts), np.diff(before[np.searchsorted(np.concatenate(places), starts)])

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """The text of each list of ids."""
        odd = np.concatenate([[0], np.cumsum(~self.plain[ids])]) if self.by_piece else np.arange(len(ids) + 1)
        whole = np.flatnonzero(np.diff(odd[offsets]))
        spelled = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), self.spelled.take(pa.array(ids)))
        # The first space is the one that encoding added.
        texts = pc.replace_substring_regex(pc.binary_join(spelled, pa.scalar("", pa.large_string())), r"\A ", "").cast(pa.string())
        if not len(whole):
            return texts
        by_model = [self.model.decode(ids[offsets[i] : offsets[i + 1]].tolist()) for i in whole.tolist()]
        mask = np.zeros(len(texts), bool)
        mask[whole] = True
        return pc.replace_with_mask(texts, pa.array(mask), pa.array(by_model, pa.string()))


@lru_cache(maxsize=2)
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def encoder(spark: SparkSession, model: str) -> Callable[[Column], Column]:
    """A column function from a text to its ids; ``model`` is the path of the model's file on the driver.

    A null text counts as empty, and an empty text has no ids.
    """
    shared = spark.sparkContext.broadcast(Path(model).read_bytes())

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        ids, offsets = _codec(shared.value).encode(texts)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids.view(np.int32)))

    return lambda text: encode(F.coalesce(text, F.lit("")))


def decoder(spark: SparkSession, model: str) -> Callable[[Column], Column]:
    """A column function from ids to the text that the model makes of them; null ids count as none."""
    shared = spark.sparkContext.broadcast(Path(model).read_bytes())

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        offsets = ids.offsets.to_numpy().astype(np.int64)
        values = ids.values.to_numpy(zero_copy_only=False)
        return _codec(shared.value).decode(values[offsets[0] : offsets[-1]], offsets - offsets[0])

    return lambda ids: decode(F.coalesce(ids, F.array().cast("array<int>")))


def round_trip(spark: SparkSession, model: str) -> Callable[[Column], Column]:
    """A column function from a text to ``struct<ids array<int>, decoded string>``: its ids and what they decode to.

    It does both at once, so that ids need not travel back to be decoded.
    """
    shared = spark.sparkContext.broadcast(Path(model).read_bytes())

    @F.arrow_udf("struct<ids array<int>, decoded string>")
    def both(texts: pa.Array) -> pa.Array:
        codec, parts = _codec(shared.value), []
        for a, b in text_groups(text_bytes(texts)[1], TEXT_BYTES):
            ids, offsets = codec.encode(texts.slice(a, b - a))
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids.view(np.int32)))
            parts.append(pa.StructArray.from_arrays([lists, codec.decode(ids, offsets)], ["ids", "decoded"]))
        return pa.concat_arrays(parts)

    return lambda text: both(F.coalesce(text, F.lit("")))
