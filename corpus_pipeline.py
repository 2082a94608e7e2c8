"""Prepares a text corpus for language-model training.

The stages run in order, each over all that the one before it kept:

1. drop documents whose language is not clear,
2. keep one document of each group of near copies,
3. replace personal data by its kind,
4. repeat or drop documents until the sources have their share of the words,
5. encode the texts as token ids.

``run`` applies them to the ``documents`` table and returns the encoded corpus.
Every stage is stored in the shared folder before the next one reads it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulspec.llm import bpe, language_id, mixing, pii, simhash
from haulspec.llm.queries import MIX_SHARE, MIX_WEIGHTS, default_tokenizer
from haulspec.sources.sinks import new_run_dir, write_table
from haulspec.sources.tables import table_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language the compression model accepts."""
    return language_id.keep_identified(docs, language_id.learn_languages(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.keep_representatives(docs, new_run_dir(spark, "simhash"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return pii.redact(docs, new_run_dir(spark, "pii"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the mix of the sources takes it."""
    mixed = mixing.mix(docs, new_run_dir(spark, "mix"), MIX_WEIGHTS, MIX_SHARE)
    return mixing.expand(docs, mixed)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``(doc_id, n_tokens, ids)``: the token ids of every document, four little-endian bytes each."""
    return bpe.encode_documents(docs, default_tokenizer(), new_run_dir(spark, "tokens")).select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), "ids"
    )


STAGES: list[tuple[str, Stage]] = [
    ("language", identify_languages),
    ("near copies", drop_near_copies),
    ("personal data", redact_personal_data),
    ("mixing", mix_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The encoded corpus made from ``<data_dir>/documents.parquet``."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, data_dir), f"{folder}/{number}")
    return docs
