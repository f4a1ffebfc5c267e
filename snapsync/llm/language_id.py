"""Language identification by rank-order n-gram profiles.

A profile lists a language's most frequent letter n-grams by falling
frequency.  A text gets such a list too, and each language is scored by how far
the text's n-grams are out of place in its profile.  The nearest profile wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapsync.llm.documents import map_texts

PROFILE_SIZE = 300
SPACE = ord(" ")
CHAR_BITS = 21
UNKNOWN = "und"
#: Salted groups in which the most frequent n-grams of a language are first sought.
SALTS = 16


@cache
def letters() -> np.ndarray:
    """By code point: the lower-case letter, or a space for anything else."""
    table = np.full(0x110000, SPACE, np.int64)
    for c in range(0x110000):
        if chr(c).isalpha():
            table[c] = ord(chr(c).lower()[0])
    return table


def ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of one to three characters, and their counts.

    Anything but letters separates words.  A separator counts as a character
    at either end of an n-gram, never inside.  N-grams are packed integers.
    """
    codes = letters()[np.frombuffer(f" {text or ''} ".encode("utf-32-le"), "<u4")]
    is_letter = codes != SPACE
    if not is_letter.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    codes = codes[np.concatenate(([True], is_letter[1:] | is_letter[:-1]))]
    single = codes[codes != SPACE]
    double = (codes[:-1] << CHAR_BITS) | codes[1:]
    triple = ((double[:-1] << CHAR_BITS) | codes[2:])[codes[1:-1] != SPACE]
    return np.unique(np.concatenate((single, double, triple)), return_counts=True)


def ranked(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The most frequent n-grams first; ties go by the n-gram."""
    return grams[np.lexsort((grams, -counts))[:size]]


def language_profiles(docs: DataFrame, lang_col: str = "lang", text_col: str = "text",
                      size: int = PROFILE_SIZE) -> dict[str, list[int]]:
    """The ranked n-grams of each language over all rows with a language.

    Counts are summed per task, then per n-gram, and the top lists are sought
    in salted groups first, so a dominant language is spread over many tasks.
    Only ``size`` n-grams per language and salt reach the driver.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[str, list] = {}
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found.setdefault(lang, []).append(ngrams(text.as_py()))
            for lang, parts in found.items():
                grams, at = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
                counts = np.bincount(at, np.concatenate([c for _, c in parts]), len(grams)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams),
                                                  pa.array(counts)], ["lang", "gram", "n"])

    counts = (docs.where(F.col(lang_col).isNotNull())
              .select(F.col(lang_col).cast("string"), F.col(text_col).cast("string"))
              .mapInArrow(run, "lang string, gram bigint, n bigint")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    salted = Window.partitionBy("lang", F.pmod(F.xxhash64("gram"), F.lit(SALTS))).orderBy(F.desc("n"), "gram")
    top: dict[str, list] = {}
    for r in counts.withColumn("rank", F.row_number().over(salted)).where(F.col("rank") <= size).collect():
        top.setdefault(r["lang"], []).append((-r["n"], r["gram"]))
    return {lang: [gram for _, gram in sorted(rows)[:size]] for lang, rows in sorted(top.items())}


class Profiles:
    """Language profiles laid out for looking up a text's n-grams in all of them at once."""

    def __init__(self, profiles: dict[str, list[int]], size: int):
        self.size, self.languages = size, sorted(profiles)
        self.grams = np.unique(np.array([g for p in profiles.values() for g in p], np.int64))
        self.ranks = np.full((len(self.grams) + 1, len(self.languages)), -1, np.int64)
        for k, lang in enumerate(self.languages):
            self.ranks[np.searchsorted(self.grams, profiles[lang]), k] = np.arange(len(profiles[lang]))

    def nearest(self, text: str | None) -> tuple[str, float]:
        """The language with the least out-of-place distance, and 1 minus its share of the largest one."""
        top = ranked(*ngrams(text), self.size)
        if not len(top) or not self.languages:
            return UNKNOWN, 0.0
        at = np.searchsorted(self.grams, top)
        known = at < len(self.grams)
        known[known] = self.grams[at[known]] == top[known]
        ranks = self.ranks[np.where(known, at, -1)]
        distance = np.where(ranks < 0, self.size, np.abs(ranks - np.arange(len(top))[:, None])).sum(axis=0)
        best = int(distance.argmin())
        return self.languages[best], float(1 - distance[best] / (self.size * len(top)))


def identify_languages(docs: DataFrame, profiles: dict[str, list[int]], size: int = PROFILE_SIZE,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, lang_pred, score)`` per row.

    Texts without a letter, NULL ones too, are ``und`` with score 0, and so is
    every text if there are no profiles.  Equal distances go to the language
    that comes first by name.
    """
    def make():
        known = Profiles(profiles, size)
        return known.nearest

    return map_texts(docs, id_col, text_col, "lang_pred string, score double", make)
