"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits; similar texts differ in few of them.  To find all
pairs that differ in at most ``max_bits``, fingerprints are cut into segments,
each with a radius of 0 or 1 such that any such pair must agree on at least
one segment up to its radius.  Each fingerprint looks up the small Hamming
balls around its segments in the table of all segments, and the complete
distance decides about every match.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapsync.llm.documents import map_texts
from snapsync.operators.graph import connected_components
from snapsync.session import materialize

BITS = 64
SEED = 42


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit integer; 0 without words.

    Words are split at ASCII white space and only A-Z are lower-cased.  A text
    with fewer words than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED)
                       for a, b in zip(starts.tolist(), ends[width - 1:].tolist())], "<u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 65536):
        part = hashes[at:at + 65536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def segments(max_bits: int) -> list[tuple[int, int, int]]:
    """``(shift, width, radius)`` of each segment.

    A pair that exceeds the radius of every segment differs in at least
    ``sum(radius + 1)`` bits, which is ``max_bits + 1``.
    """
    count = (max_bits + 2) // 2
    edges = [BITS * i // count for i in range(count + 1)]
    return [(a, b - a, 1 if 2 * i + 1 <= max_bits else 0) for i, (a, b) in enumerate(zip(edges, edges[1:]))]


def _ball(value: Column, width: int, radius: int) -> Column:
    """The segment's value and, for radius 1, each value with one more bit set.

    Of two values that differ in one bit, the one without it finds the other.
    """
    masks = [1 << i for i in range(width)] if radius else []
    masks = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    near = [F.when(value.bitwiseAND(F.lit(m)) == 0, value.bitwiseOR(F.lit(m))) for m in masks]
    return F.array_compact(F.array(value, *near))


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``(a, b)`` of distinct fingerprints ``(fp)`` that differ in at most ``max_bits`` bits.

    A pair may be listed more than once, never a pair beyond the distance.
    """
    def value(shift: int, width: int) -> Column:
        fp = F.col("fp")
        return fp if width == BITS else F.shiftrightunsigned(fp, shift).bitwiseAND(F.lit((1 << width) - 1))

    def entries(segment: int, values: Column) -> Column:
        return F.transform(values, lambda v: F.struct(F.lit(segment).alias("segment"), v.alias("value")))

    def rows(values: list[Column], name: str) -> DataFrame:
        listed = F.flatten(F.array(*[entries(i, v) for i, v in enumerate(values)]))
        return prints.select(F.col("fp").alias(name), F.explode(listed).alias("e")).select(name, "e.segment", "e.value")

    parts = segments(max_bits)
    table = rows([F.array(value(s, w)) for s, w, _ in parts], "b")
    probes = rows([_ball(value(s, w), w, r) for s, w, r in parts], "a")
    near = (F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    return (probes.join(table, ["segment", "value"]).where(near)
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")))


def near_duplicates(docs: DataFrame, shingle_words: int, max_bits: int,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, fp, component_id)`` per row: the smallest id reachable over near fingerprints.

    Copies share a fingerprint and are one vertex of the graph, however many
    there are.  NULL, empty and blank texts have fingerprint 0 and link like
    any other.  Repeated rows come back as often as they went in; an empty
    table gives no rows.  A row without an id belongs to its group, but never
    names it unless the whole group lacks ids.
    """
    prints = materialize(map_texts(docs, id_col, text_col, "fp bigint",
                                   lambda: lambda text: (fingerprint(text, shingle_words),)), "fingerprints")
    firsts = materialize(prints.groupBy("fp").agg(F.min(id_col).alias("first")), "fingerprints")
    labels = connected_components(fingerprint_links(firsts.select("fp"), max_bits)).withColumnRenamed("v", "fp")
    linked = firsts.join(labels, "fp")
    least = linked.groupBy("label").agg(F.min("first").alias("least"))
    named = linked.join(least, "label").select("fp", "least")
    components = materialize(firsts.join(named, "fp", "left")
                             .select("fp", F.coalesce("least", "first").alias("component_id")), "fingerprints")
    return prints.join(components, "fp").select(id_col, "fp", "component_id")
