"""Byte-pair encoding and decoding of texts with a public tokenizer's vocabulary.

A text is cut into words by the byte-level pattern.  A short word is held as a
contiguous array of parts and one of the ranks of adjacent parts: the least rank
is merged, its boundary is deleted and the two neighbouring ranks are looked up
anew.  All new words of one length go through these steps together, as the rows
of two matrices.  Words seen lately are remembered.  Ids travel as little-endian
unsigned 32-bit integers.
"""

from __future__ import annotations

import heapq
import json
import re
import struct
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from snapsync.llm.documents import Memory, small_slices

#: White space as Unicode defines it, for use in a character class.
SPACE = r"\t-\r \x85\xa0" + "".join(chr(c) for c in [0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
#: The byte-level split pattern that the vocabulary was made with.
WORDS = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+"
                      rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: White space and what follows up to the next; no word of the pattern crosses these cuts.
PIECES = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
#: Longer words are merged with a heap, since scanning all ranks for each merge takes quadratic time.
SHORT_WORD = 256
NO_RANK = 1 << 62
NO_PAIR = (1 << 31) - 1
#: Distinct pieces that a worker remembers in each of two generations.
REMEMBERED = 160_000


def packed(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Merge ranks and token bytes of a byte-level BPE tokenizer file."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        ids, of_char = spec["model"]["vocab"], byte_characters()
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.size = max([*ids.values(), *added.values()]) + 1
        self.bytes = [b""] * self.size
        for token, i in ids.items():
            self.bytes[i] = bytes(of_char[c] for c in token)
        self.bytes_ids = [ids[c] for c, _ in sorted(of_char.items(), key=lambda x: x[1])]
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.ranks, self.merged = {}, []
        for rank, (a, b) in enumerate(pairs):
            self.ranks[ids[a] * self.size + ids[b]] = rank
            self.merged.append(ids[a + b])
        for token, i in added.items():
            self.bytes[i] = token.encode()
        keys = np.fromiter(self.ranks, np.int64, len(self.ranks))
        order = np.argsort(keys)
        # The last entry answers for pairs that have no rank.
        self.pair_keys, self.pair_ranks = np.append(keys[order], -1), np.append(order, NO_PAIR).astype(np.int32)
        self.merged_ids, self.byte_ids = np.array(self.merged, np.int32), np.array(self.bytes_ids, np.int32)
        self.pieces = Memory(self._encode_pieces, REMEMBERED)
        self.added = added
        self.added_pattern = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")")

    def rank(self, left: int, right: int) -> int:
        return self.ranks.get(left * self.size + right, NO_RANK)

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) * self.size + right
        at = np.searchsorted(self.pair_keys[:-1], pairs)
        return self.pair_ranks[np.where(self.pair_keys[at] == pairs, at, -1)]

    def merged_words(self, words: list[str]) -> dict[str, bytes]:
        """The packed ids of each word, merged from its bytes."""
        by_length, out = defaultdict(list), {}
        for word in words:
            by_length[len(word) if word.isascii() else len(word.encode())].append(word)
        for length, alike in by_length.items():
            if length > SHORT_WORD:
                out.update((w, packed(self._encode_long([self.bytes_ids[b] for b in w.encode()]))) for w in alike)
            else:
                parts = self.byte_ids[np.frombuffer("".join(alike).encode(), np.uint8)].reshape(len(alike), length)
                out.update(zip(alike, self._merge_rows(parts)))
        return out

    def _merge_rows(self, parts: np.ndarray) -> Iterator[bytes]:
        """Merge words of equal length, one per row; every step takes one boundary out of each row that still has a ranked pair."""
        rows, done = np.arange(len(parts)), [b""] * len(parts)
        ranks = self._pair_ranks(parts[:, :-1], parts[:, 1:])
        while len(rows):
            if ranks.shape[1]:
                at = ranks.argmin(axis=1)
                least = ranks[np.arange(len(rows)), at]
                open_ = least < NO_PAIR
            else:
                open_ = np.zeros(len(rows), bool)
            if not open_.all():
                # What can't be merged further has as many parts as the matrix has columns.
                ids, width = parts[~open_].astype("<u4").tobytes(), 4 * parts.shape[1]
                for i, row in enumerate(rows[~open_].tolist()):
                    done[row] = ids[i * width:(i + 1) * width]
                if not open_.any():
                    break
                rows, parts, ranks, at, least = rows[open_], parts[open_], ranks[open_], at[open_], least[open_]
            every = np.arange(len(rows))
            parts[every, at] = self.merged_ids[least]
            n = parts.shape[1]
            keep = np.ones(parts.shape, bool)
            keep[every, at + 1] = False
            parts = parts[keep].reshape(len(rows), n - 1)
            ranks = ranks[keep[:, 1:]].reshape(len(rows), n - 2)
            right = at < n - 2
            ranks[every[right], at[right]] = self._pair_ranks(parts[every[right], at[right]], parts[every[right], at[right] + 1])
            left = at > 0
            ranks[every[left], at[left] - 1] = self._pair_ranks(parts[every[left], at[left] - 1], parts[every[left], at[left]])
        return done

    def _encode_long(self, parts: list[int]) -> list[int]:
        """The same merges in the same order, found by a heap over linked parts."""
        n = len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(self.rank(a, b), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
        heapq.heapify(heap)
        while heap:
            rank, at = heapq.heappop(heap)
            if rank == NO_RANK:
                break
            right = after[at]
            if parts[at] < 0 or right == n or self.rank(parts[at], parts[right]) != rank:
                continue
            parts[at], parts[right] = self.merged[rank], -1
            after[at] = after[right]
            if after[at] < n:
                before[after[at]] = at
                heapq.heappush(heap, (self.rank(parts[at], parts[after[at]]), at))
            if before[at] >= 0:
                heapq.heappush(heap, (self.rank(parts[before[at]], parts[at]), before[at]))
        return [p for p in parts if p >= 0]

    def _encode_pieces(self, pieces: list[str]) -> Iterator[bytes]:
        # A space and plain letters are one word, as most pieces are.
        cut = [(p,) if p.isascii() and p[1:].isalpha() and (p[0] == " " or p[0].isalpha()) else WORDS.findall(p) for p in pieces]
        known = self.merged_words(list(set(chain.from_iterable(cut))))
        return (known[words[0]] if len(words) == 1 else b"".join(map(known.__getitem__, words)) for words in cut)

    def encode(self, text: str) -> bytes:
        """The packed ids of a text."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """The packed ids of each text; many at once are quicker than one by one."""
        plain = [not any(token in text for token in self.added) for text in texts]
        pieces = [PIECES.findall(text) if p else [] for text, p in zip(texts, plain)]
        known = self.pieces.results(chain.from_iterable(pieces))
        out = [b"".join(map(known.__getitem__, found)) for found in pieces]
        for i in (i for i, p in enumerate(plain) if not p):
            out[i] = b"".join(packed([self.added[t]]) if at % 2 else self.encode(t)
                              for at, t in enumerate(self.added_pattern.split(texts[i])))
        return out

    def decode(self, ids: bytes) -> str:
        """The text of ids; bytes that aren't valid UTF-8 become replacement characters."""
        return b"".join(map(self.bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(1)
def vocabulary(tokenizer_json: str) -> Vocabulary:
    """One vocabulary per worker, whose memory serves task after task."""
    return Vocabulary(tokenizer_json)


def encode(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, ids)`` per row: the whole text's token ids as packed 32-bit integers.

    The file is read on the driver and broadcast; its size doesn't depend on
    the data.  Strings of the tokenizer's added tokens become those tokens.
    NULL and empty texts have no ids; repeated rows are encoded alike.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    out = StructType([*docs.select(F.col(id_col)).schema.fields, StructField("ids", BinaryType())])
    arrow = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_all = vocabulary(shared.value).encode_all
        for batch in batches:
            for rows in small_slices(batch, 1):
                ids = encode_all([text or "" for text in rows.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays([rows.column(0).cast(arrow.field(0).type), pa.array(ids, pa.binary())], schema=arrow)

    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(run, out)


def decode(encoded: DataFrame, tokenizer_path: str, ids_col: str = "ids") -> DataFrame:
    """The same rows with the text of ``ids_col`` added as ``decoded``; NULL ids give NULL."""
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = encoded.sparkSession.sparkContext.broadcast(file.read())
    out = StructType([*encoded.drop("decoded").schema.fields, StructField("decoded", StringType())])
    arrow = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode_ids = vocabulary(shared.value).decode
        for batch in batches:
            ids = batch.column(batch.schema.get_field_index(ids_col))
            texts = [decode_ids(x.as_py()) if x.is_valid else None for x in ids]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], schema=arrow)

    return encoded.drop("decoded").withColumn(ids_col, F.col(ids_col).cast(BinaryType())).mapInArrow(run, out)
