"""Token-id files: documents as Huffman-coded ids in document order.

A file holds blocks of ids, then a footer with the code lengths, the place, size and
checkpoints of every block, and the id and length of every document.  Codes come from
the counts over all documents.
"""

from __future__ import annotations

import io
import os
import struct
import uuid
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.chunk_table import ChunkTable
from marquee.llm.files import create, open_seekable
from marquee.llm.huffman import CHECKPOINT, Codec, code_lengths
from marquee.llm.storage import Workspace
from marquee.llm.text import hash_ranges, segments, text_bytes, text_starts, word_edges

BLOCK_IDS = 1 << 20
TEXTS_AT_ONCE = 500
MAGIC = b"TOKENIDS"
_CLOSING, _PLAIN = np.zeros(256, bool), np.zeros(256, bool)
_CLOSING[[0x2C, 0x2E]] = True
_PLAIN[65:91] = _PLAIN[97:123] = True
FILES = "part int, path string, tokens long"


class WordEncoder:
    """Encodes texts with a tokenizer, looking up the words seen before.

    ``definition`` is the tokenizer's JSON.  Words are looked up when the tokenizer ignores
    case and white space, as then a text's ids are those of its words.  Texts in which
    neighbours matter (marks that combine with letters, special tokens) go to it whole.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        whole, upper, first, second = self._ids(["ab cd.", "AB\nCD.", "ab", "cd."])
        special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.by_word = whole == upper == first + second and all("<|" in content for content in special)
        # Ids that end a word, in vocabularies that mark them.
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        names = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(names.values(), default=0) + 1, bool)
        self.ends_word[[i for name, i in names.items() if suffix and name.endswith(suffix)]] = True
        self.table = ChunkTable(self._word_ids)

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _word_ids(self, words: list[str]) -> list[bytes]:
        """The ids of each word.  Words of letters alone go to the tokenizer in one line, which is much faster."""
        lettered = [i for i, word in enumerate(words) if word.isalpha()]
        line = self.tokenizer.encode_batch_fast([" ".join([words[i] for i in lettered])], add_special_tokens=False)[0]
        ids = np.array(line.ids, np.uint32)
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) != len(lettered):  # ends are not marked, or some words are parted further
            return self._ids(words)
        ids, edges = ids.tobytes(), [0, *(4 * ends).tolist()]
        out: list[bytes | None] = [None] * len(words)
        for i, a, b in zip(lettered, edges[:-1], edges[1:], strict=True):
            out[i] = ids[a:b]
        others = [i for i, found in enumerate(out) if found is None]
        for i, found in zip(others, self._ids([words[i] for i in others]), strict=True):
            out[i] = found
        return out

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text."""
        data, offsets = text_bytes(texts)
        special = np.zeros(len(data), bool)
        special[1:] = (data[1:] == 0x7C) & (data[:-1] == 0x3C)
        marks = np.flatnonzero((data == 0xCC) | (data == 0xCD) | special) if self.by_word else offsets[:-1]
        whole = np.unique(np.searchsorted(offsets, marks, side="right") - 1) if self.by_word else np.arange(len(texts))
        out = self._by_word(data, offsets) if self.by_word else [np.zeros(0, np.uint32)] * len(texts)
        for i, ids in zip(whole.tolist(), self._ids([texts[i].as_py() for i in whole.tolist()]), strict=True):
            out[i] = np.frombuffer(ids, np.uint32)
        return out

    def _by_word(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        ids, places = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        sizes = [np.zeros(0, np.int64)]
        for a, b in segments(data):
            raw, first = data[a:b], text_starts(offsets, a, b)
            begin, end = word_edges(raw, first)
            # A full stop or comma that closes a word after a plain letter is always a piece of its own.
            closing = end[_CLOSING[raw[end - 1]] & (end - begin > 1) & _PLAIN[raw[end - 2]]] - 1
            begin, end = np.sort(np.concatenate([begin, closing])), np.sort(np.concatenate([end, closing]))
            found, size = self.table.look_up(hash_ranges(raw, begin, end), raw, begin, end)
            ids.append(found)
            places.append(begin + a)
            sizes.append(size)
        edges = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])[np.searchsorted(np.concatenate(places), offsets)]
        return np.split(np.concatenate(ids), edges[1:-1])


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def _encode(definition, end_id: int, width: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Replaces each text by its ids and the end id, as numbers of the given width."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _encoder(definition.value), np.array([end_id], width)
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                ids = [np.concatenate([ids.astype(width), end]).tobytes() for ids in encoder.encode(part.column(2))]
                yield pa.record_batch([part.column(0), part.column(1), pa.array(ids, pa.binary())], ["doc_id", "tie", "ids"])

    return run


def _count_ids(width: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            more = np.bincount(text_bytes(batch.column(0))[0].view(width))
            counts, more = (counts, more) if len(counts) >= len(more) else (more, counts)
            counts[: len(more)] += more
        used = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(used), pa.array(counts[used])], ["id", "times"])

    return run


class TokenFileWriter:
    """Appends documents to one file."""

    def __init__(self, path: str, codec: Codec):
        self.file, self.codec = create(path), codec
        self.waiting: list[np.ndarray] = [np.zeros(0, np.uint32)]
        self.waiting_ids = self.at = self.tokens = 0
        self.blocks: list[tuple[int, int, int]] = []
        self.checkpoints: list[np.ndarray] = []
        self.documents: list[tuple[int | None, int]] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.documents.append((doc_id, len(ids)))
        self.waiting.append(ids)
        self.waiting_ids += len(ids)
        if self.waiting_ids >= BLOCK_IDS:
            self._flush(keep_rest=True)

    def _flush(self, keep_rest: bool) -> None:
        ids = np.concatenate(self.waiting)
        stop = len(ids) // BLOCK_IDS * BLOCK_IDS if keep_rest else len(ids)
        for start in range(0, stop, BLOCK_IDS):
            part = ids[start : min(start + BLOCK_IDS, stop)]
            data, checkpoints = self.codec.encode(part)
            self.file.write(data)
            self.blocks.append((self.at, len(data), len(part)))
            self.checkpoints.append(checkpoints)
            self.at += len(data)
        self.tokens += stop
        self.waiting, self.waiting_ids = [ids[stop:]], len(ids) - stop

    def close(self) -> None:
        self._flush(keep_rest=False)
        footer = io.BytesIO()
        np.savez_compressed(
            footer, lengths=self.codec.lengths, blocks=np.array(self.blocks, np.int64).reshape(-1, 3),
            checkpoints=np.concatenate([np.zeros(0, np.uint32), *self.checkpoints]), sizes=np.array([n for _, n in self.documents], np.int64),
            doc_ids=np.array([d or 0 for d, _ in self.documents], np.int64), without_id=np.array([d is None for d, _ in self.documents], bool),
        )
        self.file.write(footer.getvalue() + struct.pack("<Q", len(footer.getvalue())) + MAGIC)
        self.file.close()


def read_token_file(path: str) -> Iterator[tuple[int | None, np.ndarray]]:
    """Each document's id and token ids, in the file's order, decoding one block at a time."""
    with open_seekable(path) as file:
        file.seek(file.size() - 16)
        size, magic = struct.unpack("<Q8s", file.read(16))
        if magic != MAGIC:
            raise ValueError(f"{path} is not a token-id file")
        file.seek(file.size() - 16 - size)
        footer = np.load(io.BytesIO(file.read(size)))
        codec, checkpoints = Codec(footer["lengths"]), footer["checkpoints"]
        blocks, first, have, parts = iter(footer["blocks"].tolist()), 0, 0, []
        for doc_id, missing, count in zip(footer["doc_ids"].tolist(), footer["without_id"].tolist(), footer["sizes"].tolist(), strict=True):
            while have < count:
                at, length, ids = next(blocks)
                file.seek(at)
                last = first + -(-ids // CHECKPOINT)
                parts.append(codec.decode(file.read(length), checkpoints[first:last], ids))
                first, have = last, have + ids
            ids = parts[0] if len(parts) == 1 else np.concatenate(parts)
            parts, have = [ids[count:]], have - count
            yield None if missing else doc_id, ids[:count]


def _write_files(folder: str, lengths: np.ndarray, width: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A retried task writes a file of its own; only that of the task that succeeded is listed.
        path, writer = f"{folder}/{uuid.uuid4().hex}.ids", None
        for batch in batches:
            writer = writer or TokenFileWriter(path, Codec(lengths))
            for doc_id, ids in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                writer.add(doc_id, np.frombuffer(ids.as_buffer(), width).astype(np.uint32))
        if writer:
            writer.close()
            yield pa.record_batch([pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([path]), pa.array([writer.tokens], pa.int64())], ["part", "path", "tokens"])

    return run


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Write ``docs`` (doc_id, text) in ascending order of doc_id and list the files: part, path and tokens.

    ``tokenizer`` is the path of a tokenizer's JSON on the driver.  Every document ends with
    ``end_id``; a null text is empty.  Documents without an id come first, and documents that
    share one are ordered by text.  Texts are encoded once: their ids are kept in a table while
    they are counted, sorted and written.
    """
    space, json = Workspace(docs.sparkSession, "token-ids"), Path(tokenizer).read_text(encoding="utf-8")
    width = "<u2" if max(_encoder(json).tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
    definition = docs.sparkSession.sparkContext.broadcast(json)
    texts = docs.select("doc_id", F.xxhash64("text").alias("tie"), F.coalesce("text", F.lit("")).alias("text"))
    encoded = space.save(texts.mapInArrow(_encode(definition, end_id, width), "doc_id long, tie long, ids binary"), "encoded", compression="zstd")
    counted = encoded.select("ids").mapInArrow(_count_ids(width), "id long, times long").groupBy("id").agg(F.sum("times")).collect()
    counts = np.zeros(max((i for i, _ in counted), default=0) + 1, np.int64)
    for i, times in counted:
        counts[i] = times
    ordered = encoded.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "ids")
    files = space.save(ordered.mapInArrow(_write_files(folder, code_lengths(counts), width), FILES), "files")
    space.drop("encoded")
    return files


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            out, start = [], row["start"]
            for doc_id, ids in read_token_file(row["path"]):
                out.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                start += len(ids)
            yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*out, strict=True)], ["doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_index(files: DataFrame) -> DataFrame:
    """What the listed files hold: doc_id, start (ids of all documents before it), n_tokens and ids_crc32."""
    rows, start = [], 0
    for part, path, tokens in sorted(files.select("part", "path", "tokens").collect()):
        rows.append((path, start))
        start += tokens
    listed = files.sparkSession.createDataFrame(rows, "path string, start long")
    return listed.repartition(max(1, len(rows))).mapInArrow(_read_files, "doc_id long, start long, n_tokens long, ids_crc32 long")
