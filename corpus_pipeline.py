"""Training-data pipeline: from raw documents to packed token sequences.

``STAGES`` lists the steps in order.  Each takes the session, the documents that
the step before it kept, and the data folder, and returns documents with the same
columns; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewise.llm import bpe, language, ngram_join, packing, quality, secret_scan
from stagewise.llm.tables import written

#: Predictions less certain than this reject a document.
MIN_LANGUAGE_SCORE = 0.5


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops texts that fit none of the corpus's languages and fills in missing languages."""
    predicted = language.predict_language(docs, language.train_with_limits(docs), lang_col="_lang", score_col="_score")
    kept = predicted.where((F.col("_lang") != language.UNDETERMINED) & (F.col("_score") >= MIN_LANGUAGE_SCORE))
    return kept.withColumn("lang", F.coalesce("lang", "_lang")).select(docs.columns)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    read = ["doc_id", "lang", "text"]
    # The other columns travel in one, so that no measure takes the place of any.
    other = F.struct(*(c for c in docs.columns if c not in read)).alias("_other")
    kept = quality.apply_quality_rules(docs.select(*read, other), labels).where("kept")
    return kept.select(*read, "_other.*").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of similar ones.

    Similar texts share 80% of their five-word shingles.  A hash of the whole row
    stands for the document, as ids may be null or repeated with other texts.
    """
    rows = docs.withColumn("_row", F.xxhash64(*docs.columns))
    groups = ngram_join.ngram_components(rows.select(F.col("_row").alias("doc_id"), "text"), size=5, percent=80)
    copies = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("_row")).distinct()
    return rows.join(copies, "_row", "left_anti").distinct().select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces secrets in texts by a mark."""
    clean = secret_scan.redact_secrets(docs, secret_scan.train(docs))
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenizes the documents and packs them into sequences of 1024 tokens."""
    return packing.pack_documents(docs, bpe.ranks_file())


STAGES = [
    ("language", identify_language),
    ("quality", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the folder's documents; each result is written first."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), f"pipeline-{name}")
    return docs
