"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it left, and returns those
that it keeps; the last one returns the packed pieces.  ``run`` writes every
stage's result as a table in the shared work folder and reads it again, so a
failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.llm import contamination, line_dedup, packing, quality, shingle_join
from tidemill.llm.text import document_key, tokenizer_file, without
from tidemill.session import work_dir


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the quality classifier doesn't reject, learned from all labels."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return quality.worth_keeping(docs, labels.select("doc_id", F.col("quality").alias("label")))


def distinct_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without lines that stand elsewhere before; those left without text go."""
    left = line_dedup.without_repeated_lines(docs, count_as=None, keep_emptied=False)
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else left


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return shingle_join.representatives(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that repeat no passage of the benchmark."""
    found = contamination.contaminated_documents(docs.select(document_key().alias("doc_id"), "text"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return without(docs, found.where("n_hit > 0").select(F.col("doc_id").alias("doc")))


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents' tokens, packed into sequences."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", distinct_lines),
    ("n-gram Jaccard join", distinct_documents),
    ("benchmark decontamination", clean_documents),
    ("best-fit packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of ``folder`` after all stages."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
