"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All but the last preserve the document
schema, so each stage's output is a usable corpus. Null text is treated as empty, repeated rows as
duplicates, and rows with a null ID as regular documents. Text is never truncated, extra columns
pass through unchanged regardless of their names, and empty input produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bondlake.functions.binding import evaluate_once
from bondlake.llm.decontamination import flag_contamination
from bondlake.llm.near_dedup import group_near_duplicates
from bondlake.llm.packing import tokenize_and_split, pack_pieces
from bondlake.llm.quality_rules import evaluate_quality
from bondlake.llm.suffix_dedup import remove_repeated_bytes
from bondlake.llm.workspace import store


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the combined quality rules classify as prose."""
    return _unpack_extra_columns(
        evaluate_quality(_pack_extra_columns(docs)).docs.filter("kept"), docs
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates."""
    return _unpack_extra_columns(
        group_near_duplicates(_pack_extra_columns(docs)).filter("keep"), docs
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages and drop any documents left blank by the removal."""
    deduped_df = remove_repeated_bytes(_pack_extra_columns(docs))
    should_keep = (F.size("removed_spans") == 0) | F.col("kept_text").rlike(r"\S")
    updated_df = deduped_df.withColumn(
        "text", evaluate_once(F.when(should_keep, F.col("kept_text")))
    )
    cleaned_df = _unpack_extra_columns(updated_df.filter("text IS NOT NULL"), docs)
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text matches the snapshot's benchmark."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _unpack_extra_columns(
        flag_contamination(_pack_extra_columns(docs), benchmark).filter(
            "NOT contaminated"
        ),
        docs,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token `ids`, checksum and packed position."""
    return pack_pieces(tokenize_and_split(docs)).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a snapshot's `documents` table, writing each result to Parquet."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs


def _pack_extra_columns(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, nesting the rest in a struct so operators cannot overwrite them."""
    passthrough_cols = [
        _quote_identifier(name) for name in docs.columns if name != "text"
    ]
    return docs.select("doc_id", "text", F.struct(*passthrough_cols).alias("others"))


def _unpack_extra_columns(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    return df.select("others.*", "text").select(
        *map(_quote_identifier, reference_df.columns)
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "snapshot", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    session = SparkSession.builder.appName("corpus_pipeline").getOrCreate()
    run(session, args.snapshot).write.parquet(args.output)
