"""Jobs over the document and vector tables of a data folder.

Each takes the session and the folder with ``<table>.parquet`` and reads the
whole table.  Digest columns are derived from the operators' real outputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewise.llm import (
    bpe,
    chat,
    cover_tree,
    importance,
    language,
    ngram_join,
    packing,
    periodic,
    quality,
    secret_scan,
    sharding,
    topk,
    toxicity,
)

N_SHARDS = 24


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(of: int) -> Column:
    """Documents are dealt into folds by a checksum of their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")), F.lit(1)) % of


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every text."""
    encoder = bpe.SharedEncoder(spark, bpe.ranks_file())
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = bpe.encode_texts(docs, encoder).drop("text")
    return bpe.decode_ids(encoded, encoder).select(
        "doc_id",
        F.expr("cast(octet_length(token_ids) div 4 as long)").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every text, learned from three quarters of the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    held_out = _fold(4) == 2
    model = language.train(docs.where(~held_out))
    return language.predict_language(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every text, learned from four fifths of the labelled ones."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = _fold(5) == 0
    model = toxicity.train(docs.where(~held_out), labels)
    scored = toxicity.score_toxicity(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return scored.drop("text").withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share 85% of their four-word shingles."""
    return ngram_join.ngram_components(_table(spark, data_dir, "documents"), size=4, percent=85)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every text: counts by pattern, and all spans, those of patterns as whole matches."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    scanned = secret_scan.scan_secrets(docs, secret_scan.train(docs)).drop("text")
    kinds = [kind for kind, *_ in secret_scan.PATTERNS]

    order = F.array(*map(F.lit, [*kinds, secret_scan.MODEL_KIND]))

    def listed(spans: Column) -> Column:
        placed = F.transform(spans, lambda s: F.struct(s.match_start, F.array_position(order, s.kind), s.kind, s.end))
        return F.array_join(F.transform(F.array_sort(placed), lambda s: F.concat_ws(":", s.kind, s.match_start, s.end)), ",")

    def of(*wanted: str) -> Column:
        return F.filter("secrets", lambda s: s.kind.isin(*wanted))

    return scanned.select(
        "doc_id",
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(listed(of(*kinds)), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", topk.quantized(F.col("embedding")).alias("vector"))
    return topk.top_k(vectors, F.col("vec_id") % 100 == 0, k=10)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every text and whether the quality rules keep it."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    measured = quality.written(quality.measure(docs).drop("text"), "quality-measures")
    cutoffs = quality.choose_cutoffs(measured, _table(spark, data_dir, "labels"))
    return quality.judge(measured, cutoffs).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces in training sequences of 1024 tokens."""
    pieces = packing.pack_documents(_table(spark, data_dir, "documents"), bpe.ranks_file())
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document in a reproducible shuffle."""
    rows = _table(spark, data_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
    )
    placed = sharding.assign_shards(rows, ["doc_id", "text_crc32", "size"], N_SHARDS)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def chat_digests(turns: DataFrame, tokenizer_path: str) -> DataFrame:
    """What formatted conversations say when read back, as counts and digests."""
    read = chat.read_chats(chat.format_chats(turns, tokenizer_path), tokenizer_path)
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    learned = F.array_join("learned_texts", "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.char_length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """Per document (doc_id, text): its periodic runs, the longest one, and digests."""
    found = periodic.find_periodic_runs(docs.select("doc_id", "text"))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    # The longest run; of equally long ones the first, then the shortest period.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length, -r.start, -r.period, r.alias("run")))).run
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.start",
        "longest.length",
        "longest.period",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the documents, drawn to resemble the benchmark's texts."""
    docs, target = _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")
    return importance.resample(docs, target, percent=25, seed=7).select(
        "doc_id", "n_features", "weight", "score", "rank"
    )


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of vectors with the same label and a cosine of at least 0.93."""
    return cover_tree.near_duplicate_vectors(_table(spark, data_dir, "embeddings"), threshold=0.93)
