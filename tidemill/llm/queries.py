"""The operators over the tables of a text corpus: each takes (spark, folder of Parquet tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.llm import centroids, contamination, language, lattice_lm, line_dedup, packing, quality, shingle_join, token_counts, toxicity, vector_dedup, web_text
from tidemill.llm.text import fold, tokenizer_file

#: Longest context that a document may fill before it is reported.
CONTEXT_TOKENS = 1024


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context."""
    counts = token_counts.token_counts(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences, with a checksum of its ids."""
    docs = _table(spark, folder, "documents")
    pieces = packing.token_pieces(docs, tokenizer_file("word_bpe_49k.json"))
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32"))
    return packing.pack(digests, packing.expected_pieces(docs, 2048))


def document_log_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """How probable every document is under a model of six sevenths of them; the others are held out."""
    docs = _table(spark, folder, "documents")
    scores = lattice_lm.text_scores(docs, docs.where(~fold(7, 2)), tokenizer_file("piece_bpe_32k.model"))
    return scores.withColumn("held_out", fold(7, 2))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in passages of the benchmark, and a digest of the items."""
    found = contamination.contaminated_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    items = F.array_sort(F.array_distinct(F.col("matches.item_id")))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document by models of four fifths of them; the others are held out."""
    docs = _table(spark, folder, "documents")
    found = language.identified_languages(docs, language.fitted_identifier(docs.where(~fold(5, 0))))
    return found.select("doc_id", fold(5, 0).alias("held_out"), "lang_pred", "score", "bits", "accepted")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score of every document, learned from the labels of four fifths of them; the others are held out."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    scores = quality.quality_scores(docs, labels.where(~fold(5, 0)).select("doc_id", F.col("quality").alias("label")))
    return scores.select("doc_id", fold(5, 0).alias("held_out"), "score", (F.col("score") >= quality.KEEP_SCORE).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score of every document, learned from the toxic ones among two thirds of them; the others are held out."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = toxicity.fitted_model(docs.where(~fold(3, 1)), labels.where(~fold(3, 1)).select("doc_id", F.col("toxic").alias("label")))
    scores = toxicity.toxicity_scores(docs, model)
    return scores.select("doc_id", fold(3, 1).alias("held_out"), "score", (F.col("score") >= toxicity.TOXIC_SCORE).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document."""
    return shingle_join.near_duplicates(_table(spark, folder, "documents"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """How many near duplicates every embedding has among those of its label, and which of each group stays."""
    return vector_dedup.near_duplicates(_table(spark, folder, "embeddings"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the lines that repeat an earlier one, and how many went."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.without_repeated_lines(docs)


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding, with the inertia and a digest of the final centroid."""
    found, centres, inertia = centroids.clusters(_table(spark, folder, "embeddings"))
    if not inertia:
        return found.selectExpr("*", "0L cluster_inertia", "0L inertia", "'' centroid_sha256")
    of_cluster = F.create_map(*(F.lit(x) for c, total in inertia.items() for x in (c, F.struct(F.lit(total).cast("long").alias("inertia"), F.sha2(F.lit(",".join(map(str, centres[c]))), 256).alias("sha256")))))
    own = of_cluster[F.col("cluster")]
    return found.select("*", own["inertia"].alias("cluster_inertia"), F.lit(sum(inertia.values())).cast("long").alias("inertia"), own["sha256"].alias("centroid_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return web_text.main_text(_table(spark, folder, "pages"))
