"""Bounded samples of labelled documents, and filters that apply what was learned from them."""

from __future__ import annotations

import pickle
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .textarrays import text_slices


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """About ``max_rows`` labelled documents with whole texts (text, label), chosen by id hash.

    All labelled rows when there are fewer. Rows without a label, an id or a document
    are left out. Only the chosen ids are sent to the tasks that scan the texts.
    """
    rows = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
            .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).distinct())
    share = min(1.0, max_rows / max(1, rows.count()))
    chosen = rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_003)) < int(share * 1_000_003))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return texts.join(F.broadcast(chosen), "id").select("text", "label")


def fitted(sample: DataFrame, train: Callable[[pa.Array, np.ndarray], object]) -> dict:
    """Run ``train`` on a bounded sample in one task and return the model's fields.

    An executor has more room for the features of a few thousand texts than the driver.
    """
    def fit(batches):
        batches = list(batches)
        held = pa.Table.from_batches(batches) if batches else pa.table(
            {"text": pa.array([], pa.string()), "label": pa.array([], pa.int32())})
        texts = pa.concat_arrays([c.cast(pa.large_string()) for c in held["text"].chunks] or
                                 [pa.array([], pa.large_string())])
        yield pa.RecordBatch.from_pydict({"model": [pickle.dumps(vars(train(texts, held["label"].to_numpy())))]})

    return pickle.loads(sample.repartition(1).mapInArrow(fit, "model binary").first()[0])


def keep_by_score(docs: DataFrame, scores: Callable[[pa.Array], np.ndarray], wanted: Callable[[np.ndarray], np.ndarray],
                  text_col: str = "text") -> DataFrame:
    """The rows, with all their columns, whose text has a wanted score."""
    def kept(batches):
        for batch in batches:
            for part in text_slices(batch, text_col):
                yield part.filter(pa.array(wanted(scores(part.column(text_col)))))

    return docs.mapInArrow(kept, docs.schema)
