"""Prepare a text corpus for training: filter, de-duplicate, mask and pack documents.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is written as
Parquet and read again as the next stage's documents. All but the last return the columns
of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.llm import jaccard_join, packing, personal_data
from tickweave.llm.bpe import read_ranks
from tickweave.llm.jobs import GOOD_FROM, TOXIC_FROM, quality_model, toxicity_model
from tickweave.llm.labelled import keep_by_score
from tickweave.session import run_folder

SEQUENCE_TOKENS = 1024


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that the toxicity field does not reject."""
    model = toxicity_model(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return keep_by_score(docs, lambda texts: model.read(texts)[0], lambda score: score < TOXIC_FROM)


def drop_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that the quality classifier does not reject."""
    model = quality_model(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return keep_by_score(docs, model.score, lambda score: score >= GOOD_FROM)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the least id of every group of near copies.

    Documents without an id stay. Rows that repeat an id are one document.
    """
    found = jaccard_join.near_duplicates(docs, words=5, percent=80)
    copies = found.where("component_id != doc_id").select("doc_id").distinct().checkpoint()
    few = copies.count() <= jaccard_join.BROADCAST_IDS
    return docs.join(F.broadcast(copies) if few else copies, "doc_id", "left_anti").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return personal_data.mask_personal_data(docs, chars_col="n_chars")


def pack_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack them, with their token ids, into training sequences."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return packing.pack(packing.token_pieces(docs, ranks, SEQUENCE_TOKENS), SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near copies", drop_near_copies),
    ("personal data", mask_personal_data),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the documents table through all stages; returns the packed pieces."""
    folder = run_folder(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
