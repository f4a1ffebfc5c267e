"""Corpus queries: each applies one operator to its whole table, ``(spark, folder) -> DataFrame``.

``folder`` holds ``documents.parquet``, ``labels.parquet`` and
``embeddings.parquet``.  Tokenizer files are looked up in the folder named by
the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapsync.llm import bpe, exact, language_id, licenses, manifest, mixing, pseudonyms, quality, simhash, token_store, toxicity, vectors
from snapsync.llm.documents import read_documents, text_digest, word_count
from snapsync.session import fresh_folder

SHINGLE_WORDS = 3
MOST_BITS = 2
END_OF_TEXT = 0
#: The setting that holds the secret under which pseudonyms are linked.
KEY_SETTING = "spark.snapsync.pseudonymKey"


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pseudonym_key(spark: SparkSession) -> str:
    """The secret from the session's settings; without one, anybody can undo the pseudonyms."""
    key = spark.conf.get(KEY_SETTING, None)
    if key is None:
        warnings.warn(f"{KEY_SETTING} is not set: pseudonyms under the public default key can be undone")
    return key or "corpus"


def held_out() -> Column:
    """A fixed fifth of the documents, which no model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by pseudonyms."""
    return pseudonyms.pseudonymise(read_documents(spark, folder), pseudonym_key(spark))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes that gives sources their target weights."""
    docs = read_documents(spark, folder).select("doc_id", "source", text_digest("text").alias("digest"),
                                                word_count("text").alias("size"))
    mix = mixing.mixed(docs, digest_col="digest")
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from the labelled ones that aren't held out."""
    docs = read_documents(spark, folder)
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet").select("doc_id", "toxic")
    labelled = docs.where(~held_out()).select("doc_id", "text").join(labels, "doc_id")
    scores = toxicity.toxicity_scores(docs, toxicity.train(labelled))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that each document names or quotes; ``base`` columns count exact phrases only."""
    found = licenses.license_matches(read_documents(spark, folder))
    phrases = [(t.label, len(licenses.words_of(t.text))) for t in licenses.TEMPLATES if t.whole]
    is_phrase = lambda m: F.struct(m["label"], m["length"]).isin([F.struct(F.lit(a), F.lit(n)) for a, n in phrases])
    base = F.filter("matches", is_phrase)

    def labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(matches["label"])), ",")

    return found.select("doc_id", "n_words", F.size(base).cast("bigint").alias("n_base"),
                        F.array_min(base["word"]).alias("first_word"), F.array_max(base["word"]).alias("last_word"),
                        labels(base).alias("base_labels"), labels(F.col("matches")).alias("labels"),
                        F.coalesce(F.array_max("matches.containment"), F.lit(0.0)).alias("score"))


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to a new store, and describe what is read back from it."""
    path = fresh_folder(spark, "token_store")
    token_store.write_store(read_documents(spark, folder), tokenizer_path(), path, END_OF_TEXT)
    return token_store.read_store(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The measures behind the quality rules for every document, and which documents are kept."""
    found = quality.quality_verdicts(read_documents(spark, folder), measures=True)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        failed.alias("base_failed"), (~failed & F.col("kept")).alias("kept"))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate embeddings of the same label, with one representative per group."""
    return vectors.near_duplicate_vectors(spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet"))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the near-duplicate group it belongs to."""
    found = simhash.near_duplicates(read_documents(spark, folder), SHINGLE_WORDS, MOST_BITS)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def exact_document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which one of those with the same text stays."""
    docs = read_documents(spark, folder).select("doc_id", "text", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"))
    return exact.exact_duplicates(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def checked_documents(docs: DataFrame, delivered_col: str) -> DataFrame:
    """A manifest of documents, and whether the text in ``delivered_col`` still proves each one's root."""
    def digest(text: str) -> Column:
        return manifest.row_digest(*map(F.col, ["doc_id", "source", "lang", "n_chars", text]))

    leaves = docs.select("doc_id", "source", digest("text").alias("leaf"), digest(delivered_col).alias("delivered"))
    folded = manifest.folded_root(F.col("delivered"), F.col("proof"))
    return (manifest.manifest(leaves)
            .select("doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("proof")).alias("proof_sha256"),
                    folded.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by profiles of those that aren't held out."""
    docs = read_documents(spark, folder)
    profiles = language_id.language_profiles(docs.where(~held_out()))
    return (language_id.identify_languages(docs, profiles)
            .select("doc_id", held_out().alias("held_out"), "lang_pred", "score"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of token ids, and digests of the ids and of the text decoded from them."""
    encoded = bpe.encode(read_documents(spark, folder), tokenizer_path())
    return bpe.decode(encoded, tokenizer_path()).select(
        "doc_id", (F.length("ids") / 4).cast("bigint").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
