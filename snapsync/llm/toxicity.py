"""Toxicity scores from a counterfactually regularised linear classifier.

A text is described by the words and word beginnings it holds.  For every
labelled text that mentions a group, a counterfactual is made by swapping the
group for another one, and training penalises any difference between the two
scores.  The classifier then can't use the mention of a group as a sign of
toxicity, which keeps neutral mentions from being flagged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapsync.llm.documents import Memory, map_texts

WORD = re.compile(r"[^\W\d_]+")
#: Lengths of the word beginnings that count as features, so that inflected and compound words are recognised.
BEGINNINGS = (4, 5, 6, 7, 8)
BUCKETS = 1 << 22
TRAINING_ROWS = 12_000
FEATURES = 4_000
LEAST_TEXTS = 4
REMEMBERED = 200_000

#: Groups of people, by kind; each term may be swapped for the next of its kind.
IDENTITY_TERMS = [
    ["women", "men", "people"], ["woman", "man", "person"], ["girls", "boys", "children"],
    ["muslims", "christians", "jews", "hindus", "buddhists", "atheists", "believers"],
    ["muslim", "christian", "jewish", "hindu", "buddhist", "atheist", "religious"],
    ["black", "white", "asian", "latino", "arab", "african", "european"],
    ["gay", "lesbian", "bisexual", "transgender", "straight", "queer"],
    ["immigrants", "refugees", "foreigners", "citizens", "residents"],
    ["disabled", "blind", "deaf", "elderly", "young"],
]


def inflected(stems: str, endings: str) -> list[list[str]]:
    """One group for each ending ('-' for none), so that a swap keeps it."""
    return [[stem + ending.strip("-") for stem in stems.split()] for ending in endings.split()]


GERMAN_TERMS = [
    ["frauen", "männer", "menschen"], ["frau", "mann", "person"], ["mädchen", "jungen", "kinder"],
    ["muslime", "christen", "juden", "hindus", "buddhisten", "atheisten", "gläubige"],
    ["schwule", "lesben", "bisexuelle", "transpersonen", "heterosexuelle"],
    ["einwanderer", "flüchtlinge", "ausländer", "bürger", "einwohner"],
    *inflected("muslimisch christlich jüdisch hinduistisch buddhistisch atheistisch religiös", "- e en er es em"),
    *inflected("schwarz weiß asiatisch lateinamerikanisch arabisch afrikanisch europäisch", "e en er es em"),
    *inflected("homosexuell lesbisch transgeschlechtlich queer", "- e en er es em"),
    *inflected("behindert blind gehörlos betagt jung", "- e er es em"),
]
FRENCH_TERMS = [
    ["femmes", "hommes", "gens"], ["femme", "homme", "personne"], ["filles", "garçons", "enfants"],
    *inflected("musulman chrétien juif hindou bouddhiste athée croyant", "- s"),
    ["musulmane", "chrétienne", "juive", "hindoue", "croyante"], ["musulmanes", "chrétiennes", "juives", "hindoues", "croyantes"],
    *inflected("noir blanc asiatique latino arabe africain européen", "- s"),
    ["noire", "blanche", "africaine", "européenne"], ["noires", "blanches", "africaines", "européennes"],
    *inflected("gay lesbienne homosexuel bisexuel transgenre hétérosexuel", "- s"),
    *inflected("immigré réfugié étranger citoyen résident", "- s"),
    *inflected("handicapé aveugle sourd âgé jeune", "- s"), ["handicapée", "sourde", "âgée"], ["handicapées", "sourdes", "âgées"],
]
SPANISH_TERMS = [
    ["mujeres", "hombres", "personas"], ["mujer", "hombre", "persona"], ["niñas", "niños", "menores"],
    ["musulmán", "cristiano", "judío", "hindú", "budista", "ateo", "creyente"],
    ["musulmanes", "cristianos", "judíos", "hindúes", "budistas", "ateos", "creyentes"],
    *inflected("musulman cristian judí ate", "a as"),
    *inflected("negr blanc asiátic latin african europe", "o a os as"), ["árabe", "negro"], ["árabes", "negros"],
    ["gay", "lesbiana", "homosexual", "bisexual", "transgénero", "heterosexual"],
    ["gais", "lesbianas", "homosexuales", "bisexuales", "heterosexuales"],
    *inflected("inmigrante refugiado extranjero ciudadano residente", "- s"),
    *inflected("discapacitado ciego sordo anciano joven", "-"), ["discapacitados", "ciegos", "sordos", "ancianos", "jóvenes"],
    *inflected("discapacitad cieg sord ancian", "a as"),
]


def swaps(groups: list[list[str]]) -> dict[str, str]:
    """Each term's next one; a term of several groups is swapped in the first."""
    return {term: terms[(i + 1) % len(terms)] for terms in reversed(groups) for i, term in enumerate(terms)}


#: Common words that tell a text's language, and its swaps.
LANGUAGES = [
    ({"the", "and", "is", "are", "of", "to", "with", "that"}, swaps(IDENTITY_TERMS)),
    ({"der", "die", "das", "und", "ist", "sind", "nicht", "ein"}, swaps(GERMAN_TERMS)),
    ({"le", "les", "et", "est", "sont", "des", "une", "dans"}, swaps(FRENCH_TERMS)),
    ({"el", "los", "las", "y", "es", "son", "una", "del"}, swaps(SPANISH_TERMS)),
]
#: All terms; one that several languages share has the swap of the first.
SWAPS = {term: other for _, terms in reversed(LANGUAGES) for term, other in terms.items()}


def swapped_words(words: set[str]) -> set[str]:
    """The words with every group swapped; shared terms are swapped within the text's language."""
    own = max(LANGUAGES, key=lambda language: len(language[0] & words))[1]
    return {own.get(w) or SWAPS.get(w, w) for w in words}


def bucket(feature: str) -> int:
    return crc32(feature.encode()) % BUCKETS


def word_features(word: str) -> tuple[int, ...]:
    """A word and its beginnings, as hash buckets; a group's name has no beginnings to share."""
    beginnings = () if word in SWAPS else (n for n in BEGINNINGS if n < len(word))
    return (bucket(word), *(bucket(f"{word[:n]}-") for n in beginnings))


def words_in(text: str | None) -> set[str]:
    return set(WORD.findall((text or "").lower()))


class Classifier(NamedTuple):
    """Weights by hash bucket, and the intercept."""
    weights: dict[int, float]
    intercept: float


def training_rows(labelled: DataFrame, label_col: str, id_col: str, text_col: str, most_rows: int) -> DataFrame:
    """``(label, features, swapped)`` of about ``most_rows`` labelled texts, evenly chosen by id.

    ``swapped`` are the features with every group swapped; NULL if there is none.
    """
    labelled = labelled.where(F.col(label_col).isin(0, 1))
    share = min(1.0, most_rows / max(1, labelled.count()))
    chosen = labelled.where(F.pmod(F.xxhash64(F.col(id_col), F.lit("training")), F.lit(1_000_000)) < share * 1_000_000)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(words: set[str]) -> bytes:
            return np.unique(np.array([f for w in words for f in word_features(w)], "<u4")).tobytes()

        for batch in batches:
            texts = [words_in(t.as_py()) for t in batch.column(1)]
            swapped = [None if words.isdisjoint(SWAPS) else packed(swapped_words(words)) for words in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(map(packed, texts), pa.binary()),
                                              pa.array(swapped, pa.binary())], ["label", "features", "swapped"])

    return (chosen.select(F.col(label_col).cast("int").alias("label"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(run, "label int, features binary, swapped binary"))


def chosen_features(texts: list[np.ndarray], labels: np.ndarray, most: int) -> np.ndarray:
    """The buckets that tell toxic texts from others best, by a chi-square test."""
    toxic = labels == 1
    ones = np.bincount(np.concatenate([t for t, y in zip(texts, toxic) if y]), minlength=BUCKETS)
    both = np.bincount(np.concatenate(texts), minlength=BUCKETS)
    expected = both * toxic.mean()
    with np.errstate(divide="ignore", invalid="ignore"):
        score = np.where(both >= LEAST_TEXTS, (ones - expected) ** 2 / expected / (1 - both / (len(texts) + 1)), 0)
    best = np.argsort(-score, kind="stable")[:most]
    return np.sort(best[score[best] > 0])


def fit(rows: list, most_features: int = FEATURES, swap_penalty: float = 1.0, ridge: float = 3e-4,
        steps: int = 400) -> Classifier:
    """Logistic regression with a penalty on the score changes of swapped texts.

    Without texts of both labels, all scores are the share of toxic ones (one
    half without any text).
    """
    labels = np.array([r["label"] for r in rows], float)
    if len(set(labels)) < 2:
        rate = (labels.sum() + 1) / (len(labels) + 2)
        return Classifier({}, float(np.log(rate / (1 - rate))))
    texts = [np.frombuffer(r["features"], "<u4") for r in rows]
    swaps = [(i, np.frombuffer(r["swapped"], "<u4")) for i, r in enumerate(rows) if r["swapped"] is not None]
    features = np.union1d(chosen_features(texts, labels, most_features),
                          [bucket(t) for t in SWAPS] if swaps else []).astype(np.int64)
    place = np.full(BUCKETS, -1)
    place[features] = np.arange(len(features))

    def matrix(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        row, at = np.repeat(np.arange(len(parts)), [len(p) for p in parts]), place[np.concatenate(parts)]
        return row[at >= 0], at[at >= 0]

    row, at = matrix(texts)
    swap_row, swap_at = matrix([t for _, t in swaps]) if swaps else (np.empty(0, int), np.empty(0, int))
    of = np.array([i for i, _ in swaps], int)
    weight = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean())) / len(labels)
    w, b = np.zeros(len(features)), 0.0
    mean, square = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
    for step in range(1, steps + 1):
        z = np.bincount(row, w[at], len(labels)) + b
        error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels) * weight
        if swaps:
            change = 2 * swap_penalty / len(swaps) * (z[of] - np.bincount(swap_row, w[swap_at], len(swaps)) - b)
            error_w = error + np.bincount(of, change, len(labels))
        else:
            change, error_w = np.empty(0), error
        slope = np.append(np.bincount(at, error_w[row], len(w)) - np.bincount(swap_at, change[swap_row], len(w))
                          + ridge * w, error.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope ** 2
        move = 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
        w, b = w - move[:-1], b - move[-1]
    return Classifier({int(f): float(x) for f, x in zip(features, w) if x}, float(b))


def train(labelled: DataFrame, label_col: str = "toxic", id_col: str = "doc_id", text_col: str = "text",
          most_rows: int = TRAINING_ROWS) -> Classifier:
    """Fit the classifier on at most about ``most_rows`` texts labelled 0 or 1.

    Their features are taken where the texts lie; only hash buckets reach the
    driver.  Rows with another label or none are left out.
    """
    return fit(training_rows(labelled, label_col, id_col, text_col, most_rows).collect())


def toxicity_scores(docs: DataFrame, model: Classifier, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, score)`` per row: how likely the whole text is toxic, from 0 to 1.

    Only the text is used.  NULL and empty texts get the score of a text
    without known words; repeated rows are scored alike.
    """
    def make():
        known = Memory(lambda words: (tuple(f for f in word_features(w) if f in model.weights) for w in words), REMEMBERED)

        def score(text: str | None) -> tuple[float]:
            words = words_in(text)
            found = set().union(*map(known.results(words).__getitem__, words))
            z = model.intercept + sum(model.weights[f] for f in sorted(found))
            return (float(1 / (1 + np.exp(-np.clip(z, -30, 30)))),)
        return score

    return map_texts(docs, id_col, text_col, "score double", make)
