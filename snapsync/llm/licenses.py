"""License scan: an exact set-similarity join of text blocks with license templates.

Texts are cut into overlapping blocks of words.  A block matches a template if
it contains at least a given share of the template's distinct words.  Template
words are ordered by how many documents of the corpus hold them, rarest first.
A block that reaches the threshold must hold one of the template's rarest words
(prefix filter) and enough template words at all (length filter), and a
comparison stops as soon as the words left can't reach it (positional filter).
Short phrases match whole: their blocks are then searched for the places where
the phrase stands word for word.

Whole license texts are cut into templates of 30 words (``license_blocks.txt``),
so that any part of them is found.  Passages that several licenses share are
left out there, or kept for the license that the others derive from.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapsync.llm.documents import map_texts

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
CAPITALS = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
CONTAINMENT = 0.8
MATCHES = "n_words bigint, matches array<struct<label: string, word: bigint, length: int, containment: double>>"


class Template(NamedTuple):
    """A phrase to find whole, or a text to find by its words; ``must`` are words that have to follow each other."""
    label: str
    text: str
    whole: bool = False
    must: str = ""


def creative_commons_notices() -> Iterator[Template]:
    """The usual notice of each variant, in the spellings of all versions."""
    nc, sa = ["noncommercial", "non commercial"], ["sharealike", "share alike"]
    nd = ["noderivatives", "noderivs", "no derivatives", "no derivative works"]
    variants = {"nc": nc, "sa": sa, "nd": nd, "nc-sa": [f"{a} {b}" for a in nc for b in sa],
                "nc-nd": [f"{a} {b}" for a in nc for b in nd]}
    for variant, spellings in variants.items():
        for words in spellings:
            yield Template(f"cc-by-{variant}", f"this work is licensed under a creative commons attribution {words} "
                                               "international license", must=f"attribution {words}")


def text_blocks() -> Iterator[Template]:
    for line in Path(__file__).with_name("license_blocks.txt").read_text("utf-8").splitlines():
        yield Template(*line.split("\t"))


#: Phrases that name a license, public license notices, and the blocks of whole license texts.
TEMPLATES = [
    Template("mit", "under the mit license", True),
    Template("apache-2", "apache license version 2", True),
    Template("cc-by-nc", "cc by nc", True),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
                    "associated documentation files"),
    Template("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the "
                         "license at apache org licenses"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
                    "provided that the following conditions are met"),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu "
                    "general public license as published by the free software foundation"),
    Template("gpl", "this work is licensed under the gnu general public license"),
    Template("mpl-2", "this source code form is subject to the terms of the mozilla public license"),
    Template("cc-by", "this work is licensed under a creative commons attribution international license"),
    Template("lgpl", "this library is free software you can redistribute it and or modify it under the terms of the gnu "
                     "lesser general public license as published by the free software foundation",
             must="gnu lesser general public license"),
    Template("agpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu "
                     "affero general public license as published by the free software foundation",
             must="gnu affero general public license"),
    Template("lgpl", "this work is licensed under the gnu lesser general public license",
             must="under the gnu lesser general public license"),
    Template("agpl", "this work is licensed under the gnu affero general public license",
             must="under the gnu affero general public license"),
    Template("mit", "the software is provided as is without warranty of any kind express or implied including but not limited "
                    "to the warranties of merchantability fitness for a particular purpose and noninfringement",
             must="particular purpose and noninfringement"),
    Template("cc-by-nc", "noncommercial means not primarily intended for or directed towards commercial advantage or monetary "
                         "compensation", must="noncommercial means not primarily"),
    Template("cc-by-sa", "the adapter s license you apply must be a creative commons license with the same license elements "
                         "this version or later", must="same license elements"),
    *creative_commons_notices(),
    *text_blocks(),
]


def is_variant(label: str, of: str) -> bool:
    """Whether a license has the text of another one with more terms or other ones."""
    return (label in ("lgpl", "agpl") and of == "gpl"
            or of.startswith("cc-by") and set(label.split("-")) > set(of.split("-")))


def words_of(text: str | None) -> list[str]:
    """Runs of letters, digits and non-ASCII characters, with A-Z lower-cased."""
    return WORD.findall((text or "").translate(CAPITALS))


class BlockIndex:
    """The templates' words in corpus order, rarest first, with their prefixes indexed."""

    def __init__(self, templates: list[Template], documents_with: dict[str, int], containment: float):
        self.templates = templates
        self.phrases = [words_of(t.text) for t in templates]
        self.musts = [f" {t.must} " if t.must else "" for t in templates]
        self.step = max(map(len, self.phrases))
        self.order = {w: i for i, w in enumerate(sorted({w for p in self.phrases for w in p},
                                                        key=lambda w: (documents_with.get(w, 0), w)))}
        self.tokens = [sorted({self.order[w] for w in p}) for p in self.phrases]
        self.needed = [len(t) if template.whole else math.ceil(containment * len(t) - 1e-9)
                       for t, template in zip(self.tokens, templates)]
        words = list(self.order)
        self.prefixes = defaultdict(list)
        for k, (tokens, needed) in enumerate(zip(self.tokens, self.needed)):
            for token in tokens[:len(tokens) - needed + 1]:
                self.prefixes[words[token]].append(k)

    def overlap(self, tokens: list[int], block: list[int], needed: int) -> int:
        """Common entries of two ascending lists, or 0 once ``needed`` is out of reach."""
        i = j = common = 0
        while i < len(tokens) and j < len(block):
            if common + min(len(tokens) - i, len(block) - j) < needed:
                return 0
            a, b = tokens[i], block[j]
            common += a == b
            i += a <= b
            j += b <= a
        return common if common >= needed else 0

    @staticmethod
    def most_specific(found: list[tuple[str, int, int, float]]) -> Iterator[tuple[str, int, int, float]]:
        """The matches without those of a license of which a variant matches in the same run of overlapping blocks."""
        runs, end = [], -1
        for match in found:
            if match[1] >= end:
                runs.append([])
            runs[-1].append(match)
            end = match[1] + match[2]
        for run in runs:
            labels = {m[0] for m in run}
            yield from (m for m in run if not any(is_variant(label, m[0]) for label in labels))

    def matches(self, words: list[str]) -> Iterator[tuple[str, int, int, float]]:
        """(label, first word, words, containment) of matching blocks and phrase places."""
        if self.prefixes.keys().isdisjoint(words):
            return
        candidates = defaultdict(set)
        for at, word in enumerate(words):
            for k in self.prefixes.get(word, ()):
                candidates[at // self.step].add(k)
                candidates[max(0, at // self.step - 1)].add(k)
        places, found = set(), []
        for block_no, templates in sorted(candidates.items()):
            start = block_no * self.step
            block = words[start:start + 2 * self.step]
            tokens = sorted({self.order[w] for w in block if w in self.order})
            best = {}
            for k in sorted(templates):
                if len(tokens) < self.needed[k] or not (common := self.overlap(self.tokens[k], tokens, self.needed[k])):
                    continue
                phrase = self.phrases[k]
                if self.templates[k].whole:
                    places.update((k, start + i) for i in range(len(block) - len(phrase) + 1)
                                  if block[i:i + len(phrase)] == phrase)
                elif self.musts[k] in f" {' '.join(block)} ":
                    label = self.templates[k].label
                    best[label] = max(best.get(label, 0), common / len(self.tokens[k]))
            found += [(label, start, len(block), share) for label, share in best.items()]
        yield from self.most_specific(found)
        for k, at in sorted(places):
            yield self.templates[k].label, at, len(self.phrases[k]), 1.0


def word_documents(docs: DataFrame, words: set[str], text_col: str = "text") -> dict[str, int]:
    """In how many documents each of the given words stands, over the whole corpus."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()
        for batch in batches:
            for text in batch.column(0):
                found.update(words.intersection(words_of(text.as_py())))
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())],
                                         ["word", "n"])

    counts = docs.select(F.col(text_col).cast("string")).mapInArrow(run, "word string, n bigint")
    return {r["word"]: r["n"] for r in counts.groupBy("word").agg(F.sum("n").alias("n")).collect()}


def license_matches(docs: DataFrame, templates: list[Template] = TEMPLATES, containment: float = CONTAINMENT,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_words, matches)`` per row, with the label, place and containment of every match.

    A phrase matches at every place where its words stand in a row; another
    template matches in every block that holds enough of its words.  Where a
    variant of a license matches, the license itself doesn't.  NULL and
    empty texts have no words and no matches; repeated rows match alike.
    """
    counts = word_documents(docs, {w for t in templates for w in words_of(t.text)}, text_col)

    def make():
        index = BlockIndex(templates, counts, containment)

        def scan(text: str | None) -> tuple:
            words = words_of(text)
            return len(words), [dict(zip(("label", "word", "length", "containment"), m)) for m in index.matches(words)]
        return scan

    return map_texts(docs, id_col, text_col, MATCHES, make)
