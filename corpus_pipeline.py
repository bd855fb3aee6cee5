"""Preparing a text corpus for language-model training, stage by stage.

Documents pass language identification, line deduplication, near-duplicate
removal and benchmark decontamination, and end as tokens.  Each stage reads
what the one before it wrote, so a run can be taken up again at any stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm.decontamination import contaminated, find_contamination
from ticklake.llm.languages import fit_languages, identify_languages
from ticklake.llm.line_dedup import drop_recurring_lines
from ticklake.llm.near_dedup import near_duplicate_classes
from ticklake.llm.tokenization import encode_texts, tokenizer_path
from ticklake.session import new_work_dir
from ticklake.sources.tables import read_table

MIN_LANGUAGE_SHARE = 0.5


def _row():
    """Hash of a row's id and text: rows stay apart even where ids repeat or are null."""
    return F.xxhash64("doc_id", "text")


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(_row().alias("doc_id"), "text")


def _without(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """``docs`` without the rows whose key is in column ``row`` of ``rows``."""
    return docs.join(rows, _row() == rows["row"], "left_anti")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which one known language makes up half the words or more."""
    found = identify_languages(_keyed(docs), fit_languages(docs))
    rejected = found.where((F.col("lang_pred") == "und") | (F.col("score") < MIN_LANGUAGE_SHARE))
    return _without(docs, rejected.select(F.col("doc_id").alias("row")))


def without_recurring_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, less the lines that another document brought before."""
    kept = drop_recurring_lines(docs)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept.drop("n_dropped")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate class.  Documents left without text, copies line by line, go too."""
    filled = docs.where(F.length(F.trim("text")) > 0)
    copies = near_duplicate_classes(_keyed(filled)).where("doc_id != class_id")
    return _without(filled, copies.select(F.col("doc_id").alias("row"))).dropDuplicates(["doc_id", "text"])


def without_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    found = find_contamination(_keyed(docs), read_table(spark, sf_dir, "benchmark"))
    tainted = found.where(contaminated(F.size("hit_words"), F.col("n_words")))
    return _without(docs, tainted.select(F.col("doc_id").alias("row")))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, ready for training, with the text they decode to."""
    return encode_texts(docs, tokenizer_path())


STAGES = [
    ("language", known_language),
    ("lines", without_recurring_lines),
    ("near duplicates", without_near_duplicates),
    ("benchmark", without_benchmark_text),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, writing each result to the shared work folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
