"""Bounded samples of labelled texts for fitting classifiers, and arrays shared by them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def hashed_part(id_col: str, parts: int):
    """Stable part 0..parts-1 of a row: CRC-32 of its id as text."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % parts


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int, id_col: str = "doc_id") -> pa.Table:
    """Up to ``per_class`` texts of each label value, drawn by a hash of the id.

    Ids are drawn first, so only the texts of drawn rows reach the caller.
    Rows without a label are left out.
    """
    order = Window.partitionBy("label").orderBy(F.xxhash64("id"), "id")
    known = labels.select(F.col(id_col).alias("id"), F.col(label).alias("label")).where("id is not null and label is not null")
    sizes = known.groupBy("label").agg(F.count("*").alias("n"))
    # One row per class is sent to all tasks, and about twice the wanted rows of each go on to be put in order.
    drawn = (
        known.join(F.broadcast(sizes), "label")
        .where(F.pmod(F.xxhash64("id", F.lit(1)), F.col("n")) < 2 * per_class)
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= per_class)
        .select("id", "label")
    )
    texts = docs.select(F.col(id_col).alias("id"), "text")
    # At most per_class ids of each class: small enough to send, so texts are not shuffled.
    return texts.join(F.broadcast(drawn), "id").orderBy("id", "text").select("text", "label").toArrow()


def ragged(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The places ``first[i] .. first[i] + count[i] - 1`` of all ``i``, one after another."""
    ends = np.cumsum(count)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(first - (ends - count), count) + np.arange(total)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -40, 40)))
