"""Queries that run each operator on a full snapshot, replacing large outputs with hashes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bondlake.llm.corpus import utf8
from bondlake.llm.decontamination import flag_contamination
from bondlake.llm.near_dedup import group_near_duplicates
from bondlake.llm.packing import tokenize_and_split, pack_pieces
from bondlake.llm.quality_rules import evaluate_quality
from bondlake.llm.sharding import HashRing, assign_shards
from bondlake.llm.substring_dedup import remove_repeated_words
from bondlake.llm.suffix_dedup import remove_repeated_bytes
from bondlake.llm.toxicity import train_toxicity_model


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out about 20% of the labels."""
    docs = _read_documents(spark, data_dir)
    is_held_out = F.crc32(utf8(F.col("doc_id"))) % 5 == 0
    train_labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(~is_held_out)
    scored = train_toxicity_model(docs, train_labels).score(docs)
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 1024-token sequences and return each piece's position."""
    pieces = tokenize_and_split(_read_documents(spark, data_dir))
    packed = pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    piece_cols = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    return packed.select(*piece_cols, "sequence_id", "offset", "loss_tokens")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards whose row counts differ by at most one.

    Sharding is keyed on the text, so duplicates share a shard unless it reaches capacity.
    """
    text = F.coalesce(utf8(F.col("text")), F.lit(b""))
    digests = _read_documents(spark, data_dir).select(
        "doc_id",
        (F.octet_length(text).cast("long") + 8).alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    return assign_shards(digests, HashRing(shards=24), ring_key="text_crc32").select(
        *digests.columns,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "home_shard",
    )


def repeated_word_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word sequences and summarize the result for each document."""
    normalized_text = F.trim(F.regexp_replace("kept_text", r"[\x20\x09-\x0D]+", " "))
    return remove_repeated_words(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        _total_length("removed_spans").alias("n_removed"),
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's word 13-gram overlap with the benchmark items."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return flag_contamination(_read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the one to keep."""
    return group_near_duplicates(_read_documents(spark, data_dir)).select(
        "doc_id", "class_id", "keep"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality filter result and probability of being high quality."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated = evaluate_quality(_read_documents(spark, data_dir)).docs
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "quality")


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings and summarize the result for each document."""
    return remove_repeated_bytes(_read_documents(spark, data_dir)).select(
        "doc_id",
        F.zeroifnull(F.octet_length("text")).cast("long").alias("n_bytes"),
        _total_length("removed_spans").alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")


def _total_length(spans_col: str) -> Column:
    zero = F.lit(0).cast("long")
    return F.aggregate(
        spans_col, zero, lambda total, span: total + span["end"] - span["start"]
    )
