"""Token ids in a compact columnar file format.

A store is a Parquet table whose rows are chunks of consecutive whole
documents.  A chunk's ids are cut into blocks of a fixed size; each block is
transposed into four byte planes (all lowest bytes, all second bytes, ...), and
each plane is compressed with zstandard on its own.  The other columns are the
chunk index: where a chunk starts, and the ids and lengths of its documents.
They can be read without touching the planes.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, compress, filterfalse, product

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapsync.llm.bpe import byte_characters, packed
from snapsync.llm.documents import Memory, small_slices

BLOCK_IDS = 16_384
CHUNK_IDS = 262_144
PLANES = 4
#: A word of Latin letters, with or without a space before it.
PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+").fullmatch
#: A byte that UTF-8 never uses.
NO_TEXT = 0xFF
BORDER = bytes([NO_TEXT])
#: Words that the library's model gets as one line.
LINE_WORDS = 200
#: Distinct pieces that a worker remembers in each of two generations; longer ones are encoded anew.
REMEMBERED = 250_000
LONG_PIECE = 100
#: By the last two bytes: whether they end in a letter or digit of ASCII or of two bytes.
ENDS_WORD = np.array([bytes(pair).decode(errors="replace")[-1].isalnum() for pair in product(range(256), repeat=2)])
#: ASCII characters other than letters and digits.
MARKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: First bytes of characters that are surely no white space.
VISIBLE = np.array([32 < b < 127 or b > 0xC2 and b not in (0xE1, 0xE2, 0xE3) for b in range(256)])
STORE = ("part int, start bigint, n_ids bigint, doc_ids array<bigint>, doc_lengths array<bigint>, "
         "planes array<binary>")


def pack(ids: np.ndarray, compressor: zstandard.ZstdCompressor) -> list[bytes]:
    """The compressed planes of 32-bit ids, block after block."""
    blocks = (ids[at:at + BLOCK_IDS].astype("<u4").view(np.uint8) for at in range(0, len(ids), BLOCK_IDS))
    return [compressor.compress(plane.tobytes()) for block in blocks for plane in block.reshape(-1, PLANES).T]


def unpack(planes: list[bytes], decompressor: zstandard.ZstdDecompressor) -> np.ndarray:
    """The ids that ``pack`` was given."""
    raw = [np.frombuffer(decompressor.decompress(p), np.uint8) for p in planes]
    blocks = [np.stack(raw[at:at + PLANES], axis=1).reshape(-1).view("<u4") for at in range(0, len(raw), PLANES)]
    return np.concatenate(blocks) if blocks else np.empty(0, "<u4")


def piece_starts(data: np.ndarray, ends: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Where texts may be cut so that a byte-level tokenizer treats the pieces separately.

    ``data`` holds the UTF-8 bytes of all texts, ``ends`` where each text ends;
    texts marked in ``whole`` are one piece.  Cuts are before a mark or white
    space that follows a letter or digit, and before a space that something
    visible follows.  Where bytes alone don't tell, there is no cut.
    """
    starts, cut = np.append(0, ends[:-1]), np.zeros(len(data) + 1, bool)
    last_two = np.append(np.uint8(0), data[:-2]).astype(np.uint16) << 8 | data[:-1]
    cut[1:-1] = ENDS_WORD[last_two] & MARKS[data[1:]]
    visible = VISIBLE[data]
    # The next text doesn't follow the last space of this one.
    visible[starts[starts < len(data)]] = False
    cut[:-2] |= (data[:-1] == ord(" ")) & visible[1:]
    for at in np.flatnonzero(whole):
        cut[starts[at]:ends[at]] = False
    cut[starts] = True
    return np.flatnonzero(cut[:-1])


class TextEncoder:
    """Whole texts to ids with the tokenizers library.

    A byte-level tokenizer without a normalizer treats the pieces between
    certain cuts separately, so each distinct piece is encoded once.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs a worker per core; the library's own threads would only compete with them.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        spec = json.loads(tokenizer_json)
        model, cutter = spec["model"], spec.get("pre_tokenizer") or {}
        self.by_piece = (spec.get("normalizer") is None
                         and cutter.get("type") == "ByteLevel" and cutter.get("use_regex", True)
                         and not cutter.get("add_prefix_space")
                         and not any(re.search(r"\s", t["content"]) or t["lstrip"] or t["rstrip"] or t["single_word"]
                                     for t in spec["added_tokens"]))
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.added = [t["content"] for t in spec["added_tokens"]]
        characters = sorted(byte_characters().items(), key=lambda x: x[1])
        self.characters = np.array([ord(c) for c, _ in characters], "<u4")
        # No text holds the byte 255, so no merge does, and words on both sides of it stay apart.
        border = characters[NO_TEXT][0]
        self.border = model.get("vocab", {}).get(border) if model.get("type") == "BPE" else None
        if any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges")) or any(
                border in part for merge in model.get("merges", []) for part in merge):
            self.border = None
        self.model_only = Tokenizer(self.tokenizer.model)
        self.pieces = Memory(self._encode_pieces, REMEMBERED)

    def _encode(self, texts: list[str]) -> Iterator[bytes]:
        return (packed(e.ids) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False))

    def _encode_plain(self, words: list[str]) -> Iterator[bytes]:
        """Plain words need no cutting, so the library's model takes many at once, with borders between them."""
        lines = []
        for at in range(0, len(words), LINE_WORDS):
            line = BORDER.join(map(str.encode, words[at:at + LINE_WORDS])) + BORDER
            lines.append(self.characters[np.frombuffer(line, np.uint8)].tobytes().decode("utf-32-le"))
        encoded = self.model_only.encode_batch_fast(lines, add_special_tokens=False)
        ids = np.array(list(chain.from_iterable(e.ids for e in encoded)), "<u4")
        ends, data = (4 * np.flatnonzero(ids == self.border)).tolist(), ids.tobytes()
        return (data[a:b] for a, b in zip([0, *(end + 4 for end in ends)], ends))

    def _encode_pieces(self, pieces: list[str]) -> Iterator[bytes]:
        # The first test only spares most words the slower pattern.
        plain = [self.by_piece and self.border is not None
                 and (piece[0] == " " and piece.isascii() and piece[1:].isalpha() or PLAIN_WORD(piece) is not None)
                 for piece in pieces]
        words = self._encode_plain(list(compress(pieces, plain)))
        others = self._encode([piece for piece, is_plain in zip(pieces, plain) if not is_plain])
        return (next(words if is_plain else others) for is_plain in plain)

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """The packed ids of each text; many at once are quicker than one by one."""
        encoded = [text.encode() for text in texts]
        data, ends = b"".join(encoded), np.cumsum([len(text) for text in encoded])
        if not data:
            return encoded
        whole = np.array([not self.by_piece or any(token in text for token in self.added) for text in texts])
        starts = piece_starts(np.frombuffer(data, np.uint8), ends, whole)
        borders = np.append(starts, len(data)).astype(np.int64)
        pieces = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(borders), pa.py_buffer(data)])
        pieces = pieces.dictionary_encode()
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        long = [piece for piece in distinct if len(piece) > LONG_PIECE]
        of_long = dict(zip(long, self._encode_pieces(long)))
        known = self.pieces.results(filterfalse(of_long.__contains__, distinct))
        ids = [of_long[piece] if piece in of_long else known[piece] for piece in distinct]
        _, offsets, packed_ids = pa.array(ids, pa.large_binary()).take(pieces.indices).buffers()
        at = np.frombuffer(offsets, np.int64)[np.searchsorted(starts, [0, *ends])].tolist()
        packed_ids = memoryview(packed_ids)
        return [bytes(packed_ids[a:b]) for a, b in zip(at, at[1:])]


@lru_cache(1)
def text_encoder(tokenizer_json: str) -> TextEncoder:
    """One encoder per worker, whose memory serves task after task."""
    return TextEncoder(tokenizer_json)


def write_store(docs: DataFrame, tokenizer_path: str, path: str, end_id: int,
                id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text and write the ids to a new store in ascending id order.

    ``end_id`` is appended to each document, so NULL and empty texts have one
    id.  Rows without an id come first; repeated rows are stored each.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_all, end = text_encoder(shared.value).encode_all, packed([end_id])
        compressor, part = zstandard.ZstdCompressor(level=3), TaskContext.get().partitionId()
        start, doc_ids, texts, held = 0, [], [], 0

        def chunk() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), "<u4")
            row = [part, start, len(ids), doc_ids, [len(t) // 4 for t in texts], pack(ids, compressor)]
            types = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.binary())]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)],
                                              ["part", "start", "n_ids", "doc_ids", "doc_lengths", "planes"])

        for rows in (rows for batch in batches for rows in small_slices(batch, 1)):
            for doc_id, ids in zip(rows.column(0).to_pylist(), encode_all([text or "" for text in rows.column(1).to_pylist()])):
                doc_ids.append(doc_id)
                texts.append(ids + end)
                held += len(texts[-1]) // 4
                if held >= CHUNK_IDS:
                    yield chunk()
                    start, doc_ids, texts, held = start + held, [], [], 0
        if texts:
            yield chunk()

    (docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
     .repartitionByRange("id").sortWithinPartitions("id", "text")
     .mapInArrow(run, STORE).write.option("compression", "uncompressed").parquet(path))


def read_store(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """``(id, start, ids)`` per stored document; ``start`` counts the ids of all documents before it."""
    chunks = spark.read.schema(STORE).parquet(path)
    parts = chunks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    bases = parts.select("part", before.alias("base"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor()
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(row["planes"], decompressor)
                ends = np.cumsum(row["doc_lengths"])
                starts = ends - row["doc_lengths"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["first"], pa.int64()),
                     pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())],
                    [id_col, "start", "ids"])

    return (chunks.join(bases, "part").select((F.col("base") + F.col("start")).alias("first"),
                                              "doc_ids", "doc_lengths", "planes")
            .mapInArrow(run, f"`{id_col}` bigint, start bigint, ids binary"))
