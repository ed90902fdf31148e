"""The text-corpus operators as named jobs over a folder of tables.

Each job takes (spark, data_dir), reads ``<table>.parquet`` there and returns a DataFrame.
Jobs that need a tokenizer take its folder from the environment variable TOKENIZER_DIR
unless one is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_folder, work_root
from . import (archives, binary_search, bpe, decontamination, jaccard_join, packing, personal_data, quality, shards,
               toxicity)
from .labelled import fitted, labelled_sample


#: Scores from which a document counts as toxic, or as good.
TOXIC_FROM, GOOD_FROM = 0.7, 0.3


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(modulus: int):
    """Remainder that decides which rows a classifier may learn from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC files, index the captures and read every page back."""
    pages = _table(spark, data_dir, "pages")
    folder = run_folder(spark, "archives")
    captures = archives.write_archives(pages, folder).checkpoint()
    index = archives.write_index(captures, folder)
    read = archives.read_captures(pages, folder, index)
    return read.select(F.col("id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                       F.col("refers_to").cast("long").alias("refers_to"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of strict spans, and all spans."""
    found = personal_data.find_personal_data(_table(spark, data_dir, "documents"))

    def text(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    order = F.array(*map(F.lit, personal_data.KINDS))
    everything = F.array_sort(F.transform(F.concat("strict", "added"), lambda s: F.struct(
        F.array_position(order, s["kind"]).alias("i"), s["start"].alias("start"), s["end"].alias("end"),
        s["kind"].alias("kind"))))
    counts = [F.size(F.filter("strict", _is_kind(kind))).cast("long").alias(f"n_{kind}")
              for kind in personal_data.KINDS]
    return found.select("doc_id", *counts,
                        F.sha2(text(F.col("strict")).cast("binary"), 256).alias("base_sha256"),
                        text(everything).alias("spans"))


def _is_kind(kind: str):
    return lambda span: span["kind"] == kind


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack the tokens of all documents into sequences of 1,024; returns digests of the packed ids."""
    pieces = packing.token_pieces(_table(spark, data_dir, "documents"), _ranks(spark, tokenizer_dir), 1024)
    return packing.pack(pieces, 1024).withColumn("ids_crc32", packing.ids_crc32("ids")).drop("ids")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten nearest sign codes of every hundredth embedding among all embeddings."""
    work_root(spark)
    codes = _table(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("id"), binary_search.sign_code(F.col("embedding")).alias("code"))
    found = binary_search.nearest(codes, codes.where(F.col("id") % 100 == 0), 10)
    return found.select(F.col("query_id").alias("vec_id"), "rank", F.col("id").alias("neighbour_id"), "distance")


def _ranks(spark: SparkSession, tokenizer_dir: str | None) -> bytes:
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return bpe.read_ranks(f"{folder}/byte_bpe_50k.tiktoken")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut all documents into 40 contiguous shards of nearly equal bytes."""
    rows = shards.byte_shards(_table(spark, data_dir, "documents"), 40)
    return rows.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Learn toxicity from two thirds of the labelled rows; the rest can measure it."""
    sample = labelled_sample(docs, labels.where(_fold(3) != 1), "toxic", toxicity.MAX_TRAINING_DOCS)
    return toxicity.ToxicityModel(**fitted(sample, toxicity.train))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and list its offending spans."""
    docs = _table(spark, data_dir, "documents")
    model = toxicity_model(docs, _table(spark, data_dir, "labels"))
    return toxicity.score_documents(docs, model).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "spans")


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """Learn quality from four fifths of the labelled rows; the rest can measure it."""
    sample = labelled_sample(docs, labels.where(_fold(5) != 0), "quality", quality.MAX_TRAINING_DOCS)
    return quality.QualityModel(**fitted(sample, quality.train))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality."""
    docs = _table(spark, data_dir, "documents")
    model = quality_model(docs, _table(spark, data_dir, "labels"))
    return quality.score_documents(docs, model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score",
        (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document to token ids and decode them again; returns digests of both."""
    coded = bpe.encode_texts(_table(spark, data_dir, "documents"), _ranks(spark, tokenizer_dir))
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles are alike by nine tenths."""
    return jaccard_join.near_duplicates(_table(spark, data_dir, "documents"), words=3, percent=90)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that repeat ten words in a row of a benchmark item."""
    found = decontamination.benchmark_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"), "spans")
