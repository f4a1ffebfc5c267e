"""Text operators against plain Python on small tables; all texts are made up for the tests."""

from __future__ import annotations

import os
import sys
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash

from snapsync.llm import bpe, language_id, licenses, quality, simhash, token_store, toxicity
from snapsync.session import fresh_folder
from tests.conftest import data_root

COLUMNS = "doc_id bigint, text string, fp string, ids string, n_words string, kept string, score string, start string"
PROSE = "the quick brown fox jumps over a lazy dog while seven calm owls watch from their old oak and say nothing at all tonight"
TEXTS = [None, "", " \n\t ", "one", PROSE, PROSE, PROSE.upper() + "!", PROSE.replace("calm", "cold"), "naïve café 東京 　 x",
         "a b c d e f g h i " * 40, "x" * 50_000, "word " * 30_000, "a b\x1cc  d<|endoftext|>e", "###$$$ " * 30,
         "\n".join(["same line here"] * 12 + [PROSE]),
        "Ends here<|endoftext|>", "it's. WE'LL!! don't's ²., ŉ? é.é _x_ 'tis"]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, a repeated row and columns whose names clash with those of results."""
    rows = [(i, t, *["clash"] * 6) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows + rows[4:5], COLUMNS)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_quality_measures_equal_a_plain_count(docs):
    got = by_id(quality.quality_verdicts(docs, measures=True))
    for i, text in enumerate(TEXTS):
        words = (text or "").encode().split()
        windows = defaultdict(list)
        for at in range(len(words) - 7):
            windows[tuple(words[at:at + 8])].append(at)
        covered = {w for places in windows.values() if len(places) > 1 for at in places for w in range(at, at + 8)}
        lines = [line for line in (text or "").split("\n") if line.encode().split()]
        assert (got[i]["n_words"], got[i]["n_repeat_words"]) == (len(words), len(covered))
        assert got[i]["word_chars"] == sum(len(w.decode()) for w in words)
        assert got[i]["n_dup_lines"] == len(lines) - len(set(lines))
        assert got[i]["n_symbols"] == sum(c in "#*$%&|<>" for c in text or "")
    assert {i for i in got if got[i]["kept"]} == {4, 5, 7}


def test_rules_run_by_rejections_per_cost_and_keep_whole_rows(spark, docs):
    rules = [quality.Rule("never", lambda t: False), quality.Rule("always", lambda t: True)]
    assert [r.name for r in quality.rule_order(docs, rules=rules)] == ["always", "never"]
    kept = quality.passing(docs)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [4, 4, 5, 7]
    assert quality.passing(docs.limit(0)).count() == 0


def test_fingerprints_and_groups_equal_brute_force(spark, docs):
    def plain(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    got = by_id(simhash.near_duplicates(docs, 3, 2))
    prints = [plain(t) for t in TEXTS]
    assert [got[i]["fp"] & (1 << 64) - 1 for i in range(len(TEXTS))] == prints
    for i in range(len(TEXTS)):
        assert got[i]["component_id"] == min(j for j, p in enumerate(prints) if p == prints[i])
    assert simhash.near_duplicates(docs.limit(0), 3, 2).count() == 0


@pytest.mark.parametrize("most_bits", range(5))
def test_multi_index_finds_every_pair_within_the_distance(spark, most_bits):
    rng = np.random.default_rng(most_bits)
    prints = {0, (1 << 64) - 1} | {int(x) for x in rng.integers(0, 1 << 63, 12)}
    for p in list(prints):
        for flips in range(1, 6):
            prints.add(p ^ sum(1 << int(b) for b in rng.choice(64, flips, replace=False)))
    signed = {p - (1 << 64) if p >> 63 else p: p for p in prints}
    found = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in signed], "fp bigint"), most_bits)
    want = {(a, b) for a, b in combinations(sorted(signed), 2) if (signed[a] ^ signed[b]).bit_count() <= most_bits}
    assert {(r["a"], r["b"]) for r in found.collect()} == want


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer
    return Tokenizer.from_file(tokenizer_file())


def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_token_ids_equal_the_librarys_and_decode_to_the_text(docs, library):
    got = by_id(bpe.decode(bpe.encode(docs, tokenizer_file()), tokenizer_file()))
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[i]["ids"], "<u4").tolist() == ids
        assert got[i]["decoded"] == library.decode(ids, skip_special_tokens=False) == (text or "")


def test_broken_bytes_decode_as_in_the_library(library):
    vocabulary = bpe.vocabulary(open(tokenizer_file(), encoding="utf-8").read())
    ids = library.encode("é東🙂", add_special_tokens=False).ids
    for part in (ids[1:], ids[:-1], ids[::-1]):
        assert vocabulary.decode(bpe.packed(part)) == library.decode(part, skip_special_tokens=False)


def test_a_token_store_returns_what_was_written(spark, docs, library, monkeypatch):
    path = fresh_folder(spark, "store")
    token_store.write_store(docs, tokenizer_file(), path, end_id=0)
    rows = token_store.read_store(spark, path).orderBy("start").collect()
    want = [(i, library.encode(TEXTS[i] or "", add_special_tokens=False).ids + [0])
            for i in sorted([*range(len(TEXTS)), 4])]
    assert [(r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist()) for r in rows] == want
    assert [r["start"] for r in rows] == [sum(len(ids) for _, ids in want[:k]) for k in range(len(want))]
    empty = fresh_folder(spark, "store")
    token_store.write_store(docs.limit(0), tokenizer_file(), empty, end_id=0)
    assert token_store.read_store(spark, empty).count() == 0


@pytest.fixture(scope="module")
def encoder():
    return token_store.TextEncoder(open(tokenizer_file(), encoding="utf-8").read())


def test_texts_cut_into_pieces_have_the_librarys_ids(encoder, library):
    parts = ["a", "Re", "s", "'", "'s", "'ll", " ", "  ", "\n", "\r\n", "\t", "\x00", "\x1c", "\x85", "\xa0", "\u2003", "\u3000", "é", "ß", "п", "²",
             "€", "×", "“", "\u0301", "東", "한국", "हि", "🙂", ".", "!", "_", "1", "23", "<|", "<|endoftext|>"]
    rng = np.random.default_rng(5)
    texts = ["".join(rng.choice(parts, n)) for n in rng.integers(0, 12, 5000)]
    texts += [f"{chr(c)}, {chr(c)} a{chr(c)}'s  " for c in range(0x80, 0x800)]
    assert encoder.encode_all(texts) == [bpe.packed(library.encode(t, add_special_tokens=False).ids) for t in texts]
    assert encoder.encode_all([]) == [] and encoder.encode_all(["", ""]) == [b"", b""]


def test_new_words_reach_the_library_many_at_once(encoder, library):
    text = " ".join("".join("abcdefghij"[int(d)] for d in str(n)) + "," * (n % 2) for n in range(10_000, 14_000))
    calls = Counter()

    def count(frame, event, called):
        if event == "c_call" and called.__name__ in ("tokenize", "encode", "encode_batch", "encode_batch_fast"):
            calls[type(called.__self__).__module__] += 1

    sys.setprofile(count)
    try:
        ids = encoder.encode_all([text])
    finally:
        sys.setprofile(None)
    assert ids == [bpe.packed(library.encode(text, add_special_tokens=False).ids)]
    assert 0 < sum(n for module, n in calls.items() if module.startswith("tokenizers")) < 100


def test_planes_round_trip_over_block_borders():
    import zstandard
    for n in (0, 1, token_store.BLOCK_IDS, 2 * token_store.BLOCK_IDS + 5):
        ids = np.random.default_rng(n).integers(0, 1 << 32, n).astype("<u4")
        planes = token_store.pack(ids, zstandard.ZstdCompressor())
        assert token_store.unpack(planes, zstandard.ZstdDecompressor()).tolist() == ids.tolist()


def test_license_blocks_equal_a_scan_of_all_blocks(spark):
    notice = licenses.TEMPLATES[3].text
    texts = [None, "", "Released Under the MIT-License. under the mit license", "cc by nc " * 3, "mit " * 500,
             " ".join(["filler"] * 70) + " " + notice, notice.replace("charge", "cost"), " ".join(notice.split()[:9]),
             "license the under mit", " ".join(["x"] * 33) + " Apache License, Version 2.0", PROSE]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = by_id(licenses.license_matches(rows))
    step = max(len(licenses.words_of(t.text)) for t in licenses.TEMPLATES)
    for i, text in enumerate(texts):
        words, want = licenses.words_of(text), set()
        for t in licenses.TEMPLATES:
            phrase = licenses.words_of(t.text)
            if t.whole:
                want |= {(t.label, at, len(phrase)) for at in range(len(words)) if words[at:at + len(phrase)] == phrase}
            else:
                blocks = {at: words[at:at + 2 * step] for at in range(0, len(words), step)}
                want |= {(t.label, at, len(b)) for at, b in blocks.items()
                         if len(set(b) & set(phrase)) >= licenses.CONTAINMENT * len(set(phrase))}
        assert got[i]["n_words"] == len(words)
        assert {(m["label"], m["word"], m["length"]) for m in got[i]["matches"]} == want
    assert licenses.license_matches(rows.limit(0)).count() == 0


@pytest.mark.parametrize("label, text", [
    ("mit", "The above copyright notice and this permission notice shall be included in all copies or substantial portions of "
            "the Software. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT "
            "NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("cc-by-nc-sa", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."),
    ("cc-by-nd", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
    ("gpl", "This work is licensed under the GNU General Public License."),
    *((label, "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
              f"{name}General Public License as published by the Free Software Foundation.")
      for label, name in [("gpl", ""), ("agpl", "Affero "), ("lgpl", "Lesser ")])])
def test_parts_and_variants_of_licenses_get_their_own_label(label, text):
    index = licenses.BlockIndex(licenses.TEMPLATES, {}, licenses.CONTAINMENT)
    for before in ("", "filler " * 50):
        assert {m[0] for m in index.matches(licenses.words_of(before + text))} == {label}


def held_out_split(spark):
    from pyspark.sql import functions as F
    docs = spark.read.parquet(f"{data_root()}/sf0.1/documents.parquet").repartition(8)
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    return docs, docs.where(~held), docs.where(held)


def test_languages_of_unseen_documents(spark, docs):
    _, seen, unseen = held_out_split(spark)
    profiles = language_id.language_profiles(seen)
    pairs = language_id.identify_languages(unseen, profiles).join(unseen.select("doc_id", "lang"), "doc_id").collect()
    assert sum(r["lang_pred"] == r["lang"] for r in pairs) > 0.99 * len(pairs)
    odd = by_id(language_id.identify_languages(docs, profiles))
    assert all((odd[i]["lang_pred"], odd[i]["score"]) == ("und", 0) for i in (0, 1, 2, 13))
    assert all(0 <= r["score"] <= 1 for r in odd.values())
    assert by_id(language_id.identify_languages(docs, {}))[4]["lang_pred"] == "und"
    assert language_id.language_profiles(seen.limit(0)) == {}


def test_ngrams_of_a_short_text():
    def code(gram):
        return sum(ord(c) << language_id.CHAR_BITS * i for i, c in enumerate(reversed(gram)))
    grams, counts = language_id.ngrams("Ab, b")
    want = Counter(["a", "b", "b", " a", "ab", "b ", " b", "b ", " ab", "ab ", " b "])
    assert dict(zip(grams.tolist(), counts.tolist())) == {code(g): n for g, n in want.items()}


def test_toxicity_of_unseen_documents(spark, docs):
    _, seen, unseen = held_out_split(spark)
    labels = spark.read.parquet(f"{data_root()}/sf0.1/labels.parquet").select("doc_id", "toxic")
    model = toxicity.train(seen.join(labels, "doc_id"))
    rows = toxicity.toxicity_scores(unseen, model).join(labels, "doc_id").collect()
    toxic = [r["score"] >= 0.5 for r in rows if r["toxic"] == 1]
    clean = [r["score"] >= 0.5 for r in rows if r["toxic"] == 0]
    assert sum(toxic) > 0.85 * len(toxic) and sum(clean) < 0.02 * len(clean)
    odd = by_id(toxicity.toxicity_scores(docs, model))
    assert odd[0]["score"] == odd[1]["score"] and all(0 <= r["score"] <= 1 for r in odd.values())


def test_swapping_groups_removes_their_weight():
    """One group stands in toxic texts only; the penalty makes its mention count as little as another's."""
    def row(label, words):
        def packed(ws):
            return np.unique(np.array([f for w in ws for f in toxicity.word_features(w)], "<u4")).tobytes()
        swapped = {toxicity.SWAPS.get(w, w) for w in words}
        return {"label": label, "features": packed(words), "swapped": packed(swapped) if swapped != words else None}

    rows = [row(1, {"vile", "muslims"})] * 30 + [row(1, {"vile"})] * 10 + [row(0, {"kind", "christians"})] * 30 \
        + [row(0, {"kind"})] * 10
    free, fair = (toxicity.fit(rows, swap_penalty=p).weights for p in (0.0, 100.0))
    group = toxicity.bucket("muslims")
    assert free[group] > 0.5 and abs(fair[group] - fair.get(toxicity.bucket("christians"), 0)) < 0.1


@pytest.mark.parametrize("text, swapped", [
    ("the blind are here", "the deaf are here"), ("die muslime sind hier", "die christen sind hier"),
    ("er ist blind und nicht hier", "er ist gehörlos und nicht hier"), ("les femmes sont ici", "les hommes sont ici"),
    ("el gay es una persona", "el lesbiana es una mujer"), ("los inmigrantes son de aquí", "los refugiados son de aquí")])
def test_groups_are_swapped_within_the_language_of_the_text(spark, text, swapped):
    rows = spark.createDataFrame([(1, 1, text)], "doc_id bigint, toxic int, text string")
    got = toxicity.training_rows(rows, "toxic", "doc_id", "text", 10).collect()[0]["swapped"]
    want = np.unique(np.array([f for w in swapped.split() for f in toxicity.word_features(w)], "<u4")).tobytes()
    assert got == want


def test_one_label_only_gives_a_constant_score():
    assert toxicity.fit([]).intercept == 0
    assert toxicity.fit([{"label": 0, "features": b"", "swapped": None}] * 8).weights == {}
