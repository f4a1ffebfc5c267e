"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes all documents that the one before it left, and its result is
written as Parquet and read again as the input of the next one:

1. quality: drops documents that break a quality rule,
2. duplicates: leaves one document of each near-duplicate group,
3. pseudonyms: replaces personal data in the texts,
4. mix: repeats or drops documents so that sources get their target weights,
5. tokens: encodes the texts.

All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapsync.llm import bpe, mixing, pseudonyms, quality, queries, simhash
from snapsync.llm.documents import read_documents, text_digest, word_count
from snapsync.session import materialize


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text passes every quality rule; NULL and empty texts don't."""
    return quality.passing(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each near-duplicate group: the one with the smallest ``doc_id``.

    Only a group without any id keeps a row that has none.
    """
    # Rows with the same text are in the same group, so no two groups share a key, whatever their ids are.
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", text_digest("text").alias("digest"))
    # The row travels as one value, so no column of its own can clash with the key.
    keyed = docs.select(F.struct("*").alias("row"), "text", key.alias("key"))
    groups = simhash.near_duplicates(keyed, queries.SHINGLE_WORDS, queries.MOST_BITS, id_col="key")
    first = groups.where(F.col("key") == F.col("component_id")).select("key")
    return keyed.join(first, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The same documents with pseudonyms for personal data."""
    return pseudonyms.pseudonymise(docs, queries.pseudonym_key(spark))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them: a document taken twice gives two equal rows."""
    digested = docs.select(F.struct("*").alias("row"), F.struct("doc_id", "source", text_digest("text").alias("digest")).alias("key"),
                           word_count("text").alias("size"))
    mix = mixing.mixed(digested.select("key.*", "size"), digest_col="digest")
    taken = mix.where("copies > 0").select(F.struct("doc_id", "source", "digest").alias("key"),
                                           F.sequence(F.lit(1), "copies").alias("copy"))
    return digested.join(taken, "key").select("row", F.explode("copy")).select("row.*")


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``(doc_id, n_tokens, ids)``: each document's token ids as packed 32-bit integers."""
    encoded = bpe.encode(docs, queries.tokenizer_path())
    return encoded.select("doc_id", (F.length("ids") / 4).cast("bigint").alias("n_tokens"), "ids")


STAGES = [
    ("quality", keep_good),
    ("duplicates", drop_near_duplicates),
    ("pseudonyms", replace_personal_data),
    ("mix", mix_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus_{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
