"""Quality rules as a short-circuit cascade.

Every rule looks at one property of a text and may reject it.  How long a rule
takes and how much it rejects is estimated on a sample; the rules then run in
the order of rejections per second, and a text that one rule rejects is not
shown to the rest.  A text is kept only if no rule rejects it, so the order
changes the cost and never the verdict.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapsync.llm.documents import map_texts

SPACES = "\t\n\x0b\x0c\r "
SYMBOLS = "#*$%&|<>"
WINDOW = 8
MEASURES = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"


class Text:
    """A text whose measures are taken when a rule first asks for them.

    Words are runs of characters other than the six ASCII white spaces.  NULL
    is a text without words.
    """

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.encode().split()

    @property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.text.count, SPACES))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def lines(self) -> list[str]:
        return [line for line in self.text.split("\n") if line.strip(SPACES)]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words that lie in a window of eight words found at least twice in the text."""
        n = self.n_words - WINDOW + 1
        if n < 2:
            return 0
        numbers: dict[bytes, int] = {}
        ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in self.words), np.int64, self.n_words)
        # Each pass numbers the distinct windows of twice the length, so equal numbers mean equal words.
        for half in (1, 2, 4):
            pairs = ids[:-half] * (len(ids) + 1) + ids[half:]
            ids = np.unique(pairs, return_inverse=True)[1]
        repeated = np.flatnonzero(np.bincount(ids)[ids] > 1)
        steps = np.zeros(self.n_words + 1, np.int64)
        np.add.at(steps, repeated, 1)
        np.add.at(steps, repeated + WINDOW, -1)
        return int(np.count_nonzero(np.cumsum(steps[:-1])))

    @cached_property
    def stuttered(self) -> int:
        return sum(a == b for a, b in zip(self.words, self.words[1:]))

    @cached_property
    def capitals(self) -> int:
        return sum(n for c, n in Counter(self.text).items() if c.isupper())


class Rule(NamedTuple):
    name: str
    rejects: Callable[[Text], bool]


#: Limits follow common practice for web text and leave ordinary prose alone.
RULES = [
    Rule("few_words", lambda t: t.n_words < 20),
    Rule("repeated_passages", lambda t: 100 * t.n_repeat_words > 30 * t.n_words),
    Rule("symbols", lambda t: 10 * t.n_symbols > t.n_words),
    Rule("word_length", lambda t: not 3 * t.n_words <= t.word_chars <= 10 * t.n_words),
    Rule("repeated_lines", lambda t: 2 * t.n_dup_lines > len(t.lines)),
    Rule("stutter", lambda t: 5 * t.stuttered > t.n_words),
    Rule("capitals", lambda t: 10 * t.capitals > 4 * t.word_chars),
]


def rule_order(docs: DataFrame, text_col: str = "text", rules: list[Rule] = RULES,
               sample_rows: int = 2000) -> list[Rule]:
    """The rules by falling rejections per second, as seen on about ``sample_rows`` texts.

    The texts are measured where they lie; only a row per rule and task
    reaches the driver.  Rules that reject nothing in the sample go last, the
    cheapest of them first.
    """
    share = min(1.0, sample_rows / max(1, docs.count()))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seconds, rejected = [0.0] * len(rules), [0] * len(rules)
        for batch in batches:
            for text in batch.column(0):
                for i, rule in enumerate(rules):
                    fresh, start = Text(text.as_py()), time.perf_counter()
                    rejected[i] += rule.rejects(fresh)
                    seconds[i] += time.perf_counter() - start
        yield pa.RecordBatch.from_pydict({"rule": list(range(len(rules))), "seconds": seconds, "rejected": rejected})

    found = (docs.select(F.col(text_col).cast("string")).sample(share, 7)
             .mapInArrow(measure, "rule bigint, seconds double, rejected bigint")
             .groupBy("rule").agg(F.sum("seconds").alias("seconds"), F.sum("rejected").alias("rejected")).collect())
    rate = {r["rule"]: (r["rejected"] / max(r["seconds"], 1e-9), -r["seconds"]) for r in found}
    return [rules[i] for i in sorted(range(len(rules)), key=lambda i: rate.get(i, (0, 0)), reverse=True)]


def quality_verdicts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     rules: list[Rule] = RULES, measures: bool = False) -> DataFrame:
    """One row per document: its id and ``kept``, whether it passes every rule.

    With ``measures`` the measures of the whole text are returned too, for
    rejected texts as well.  A NULL or empty text has no words and is rejected
    by ``few_words``.  Repeated rows are judged one by one; an empty table
    gives no rows.
    """
    ordered = rule_order(docs, text_col, rules)

    def make():
        def judge(text: str | None) -> tuple:
            t = Text(text)
            kept = not any(rule.rejects(t) for rule in ordered)
            return (kept, t.n_words, t.word_chars, t.n_symbols, t.n_dup_lines, t.n_repeat_words) if measures else (kept,)
        return judge

    return map_texts(docs, id_col, text_col, "kept boolean" + f", {MEASURES}" * measures, make)


def passing(docs: DataFrame, text_col: str = "text", rules: list[Rule] = RULES) -> DataFrame:
    """The rows whose text passes every rule, with all their columns."""
    ordered, at = rule_order(docs, text_col, rules), docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (Text(text.as_py()) for text in batch.column(at))
            yield batch.filter(pa.array([not any(rule.rejects(t) for rule in ordered) for t in texts], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
