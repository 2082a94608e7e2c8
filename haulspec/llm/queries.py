"""Queries that apply each operator to its whole table.

Every function takes ``(spark, data_dir)``, reads ``<data_dir>/<table>.parquet``
and returns one row per document, page, vector or search result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulspec.llm import (
    automaton_lm,
    bpe,
    forest,
    inner_products,
    kneser_ney,
    language_id,
    mixing,
    pii,
    quantised,
    simhash,
    warc,
)
from haulspec.sources.sinks import new_run_dir, write_table
from haulspec.sources.tables import table_path


#: Weights of the sources of the training mix, repeating, and its words as a share of all words.
MIX_WEIGHTS = [5, 2, 1]
MIX_SHARE = 1.5

#: Capture date of the archived pages; the table has none.
CAPTURED = "1970-01-01T00:00:00Z"


def default_tokenizer() -> str:
    """The byte-level tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def fold_of(doc_id: Column) -> Column:
    """One of five folds, from the CRC-32 of the doc_id written as text."""
    return F.crc32(doc_id.cast("string")) % 5


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from the labels outside fold 0."""
    docs = _read(spark, data_dir, "documents")
    held_out = fold_of(F.col("doc_id")) == 0
    model = language_id.learn_languages(docs.where(~held_out))
    return language_id.predict_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted"
    )


def document_simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies it belongs to."""
    docs = _read(spark, data_dir, "documents")
    found = simhash.near_duplicates(docs, new_run_dir(spark, "simhash"))
    return found.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of their decoding."""
    found = bpe.round_trip(
        _read(spark, data_dir, "documents"), default_tokenizer(), new_run_dir(spark, "tokens")
    )
    return found.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of the certain spans, and all spans."""
    found = pii.personal_data(_read(spark, data_dir, "documents"), new_run_dir(spark, "pii"))

    def count(kind: str) -> Column:
        number = pii.KINDS.index(kind)
        return F.size(F.filter("certain", lambda s: s["kind"] == number)).cast("bigint").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, pii.KINDS),
        F.sha2(pii.written(F.col("certain")), 256).alias("base_sha256"),
        pii.written(F.array_distinct(F.concat("certain", "added"))).alias("spans"),
    )


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a weighted mix of the sources takes from every document."""
    docs = _read(spark, data_dir, "documents")
    return mixing.mix(docs, new_run_dir(spark, "mix"), MIX_WEIGHTS, MIX_SHARE).select(
        "doc_id", "size", "source_size", "target", "taken", "copies"
    )


def page_archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and report what each record holds."""
    folder = new_run_dir(spark, "warc")
    archives = write_table(warc.write_archives(_read(spark, data_dir, "pages"), CAPTURED), f"{folder}/archives")

    def page(record_id: str) -> Column:
        return F.regexp_extract(record_id, "[0-9-]+", 0).try_cast("bigint")

    records = write_table(
        warc.read_archives(archives).select(
            page("record_id").alias("page_id"), F.octet_length("payload").cast("bigint").alias("payload_bytes"),
            F.col("digest").alias("payload_digest"), "record_type", page("refers_to").alias("refers_to"),
        ),
        f"{folder}/records",
    )
    shared = records.where("record_type = 'response'").select(
        F.col("page_id").alias("first_id"), F.col("payload_digest").alias("first_digest"),
        F.col("payload_bytes").alias("first_bytes"),
    ).distinct()
    revisits = records.where("record_type = 'revisit'").join(
        shared, (F.col("refers_to") == F.col("first_id")) & (F.col("payload_digest") == F.col("first_digest"))
    ).select("page_id", F.col("first_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")
    return records.where("record_type = 'response'").unionByName(revisits)


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth vec_id."""
    vectors = _read(spark, data_dir, "embeddings")
    return forest.nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def vector_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links of every vector to near copies, and the group of near copies it belongs to."""
    found = quantised.near_duplicates(_read(spark, data_dir, "embeddings"), new_run_dir(spark, "vectors"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def vector_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest inner products of every fiftieth vec_id, over components in steps of 1/256."""
    numbers = F.col("embedding").cast("array<double>")
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = _read(spark, data_dir, "embeddings").select(
        "vec_id", F.when(finite, F.transform(numbers, lambda x: F.floor(256 * x))).alias("embedding")
    )
    return inner_products.largest_products(
        vectors, vectors.where(F.col("vec_id") % 50 == 0), new_run_dir(spark, "inner_products")
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a model learnt from those outside fold 1."""
    return automaton_lm.score_documents(
        _read(spark, data_dir, "documents"), fold_of(F.col("doc_id")) == 1, new_run_dir(spark, "lm")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of every document, and whether it lies where good texts of its language do."""
    trusted = _read(spark, data_dir, "labels").where("quality = 1")
    return kneser_ney.judge_documents(
        _read(spark, data_dir, "documents"), trusted, new_run_dir(spark, "quality")
    )
