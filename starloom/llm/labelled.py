"""Bounded samples of labelled texts to fit classifiers on, and scoring of whole tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm import arrays
from starloom.llm.tables import stored

#: Reads a chunk of texts (bytes and bounds) and returns a row of numbers for each.
Features = Callable[[np.ndarray, np.ndarray], np.ndarray]


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """About ``rows`` different labelled texts as ``(doc_id, text, label)``, stored.

    Which ones depends on their ids alone. Repeated texts count once, so that copies don't pass
    for evidence.
    """
    labels = labels.filter(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label"))
    share = min(1.0, rows / max(1, labels.count()))
    chosen = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return stored(texts.groupBy(F.xxhash64("text").alias("same")).agg(F.min_by(F.struct("doc_id", "text", "label"), "doc_id").alias("one"))
                  .select("one.*"), "labelled")


def collect_features(sample: DataFrame, features: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature rows, labels and ids of a bounded sample, in order of their ids."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in arrays.chunks(batch.column(1)):
                found = features(data, bounds)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(found)), batch.column(2).slice(row, len(found)), pa.array(list(found))],
                    ["doc_id", "label", "x"])

    arrays.small_batches(sample.sparkSession)
    rows: pd.DataFrame = (sample.select(F.col("doc_id").cast("long"), "text", "label")
                          .mapInArrow(read, "doc_id long, label int, x array<double>").toPandas().sort_values("doc_id"))
    return (np.stack(rows.x) if len(rows) else np.zeros((0, 1))), rows.label.to_numpy(float), rows.doc_id.to_numpy()


def score_texts(docs: DataFrame, score: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """``(doc_id, score)`` for every text, with ``score`` called on chunks of texts."""
    arrays.small_batches(docs.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in arrays.chunks(batch.column(1)):
                found = score(data, bounds)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(found)), pa.array(found)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(read, "doc_id long, score double")


def fold(doc_id: str, parts: int) -> Column:
    """A fold number from the id's CRC-32."""
    return F.crc32(F.col(doc_id).cast("string")) % parts
