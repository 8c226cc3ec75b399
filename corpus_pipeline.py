"""Pipeline that turns raw documents into training sequences.

Each stage is a function of ``(spark, docs, data_dir)``. Its result is written
and read again as the next stage's documents, so a lost executor never costs more
than one stage. All stages but the last keep the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quizlake.llm import jaccard_join, line_dedup, packing, quality, suffix_dedup
from quizlake.llm.common import documents, fresh, stored
from quizlake.llm.jobs import good_labels
from quizlake.llm.vocabulary import rank_file


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that importance resampling draws."""
    return quality.resample(docs, good_labels(spark, data_dir), result="_quality").filter("_quality.kept").select(docs.columns)


def drop_common_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that at least five documents share from all but one of them."""
    found = line_dedup.drop_common_lines(docs, result="_lines")
    return with_text(docs, found, F.col("_lines.kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group that is at least 80 % alike in five-word shingles, that of the least id.

    Repeated rows and rows without an id are members like any other.
    """
    key = fresh(docs, "_key")
    rows = docs.withColumn(key, suffix_dedup.text_key("doc_id", "text"))  # one key for repeated rows
    groups = jaccard_join.near_groups(rows, id_col=key).select("id", "component")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", key)).alias("first")
    kept = rows.select(key, "doc_id").join(groups, F.col(key) == F.col("id")).groupBy("component").agg(first).select(F.col(f"first.{key}").alias("_kept"))
    return rows.join(kept, F.col(key) == F.col("_kept"), "left_semi").dropDuplicates([key]).drop(key)


def drop_repeated_strings(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove strings of 200 bytes that occur twice; a character cut in two goes whole."""
    found = suffix_dedup.drop_repeats(docs, result="_repeats")
    whole = F.try_validate_utf8(F.col("_repeats.kept").cast("string"))
    mended = F.replace(F.make_valid_utf8(F.col("_repeats.kept").cast("string")), F.lit("\ufffd"), F.lit(""))
    return with_text(docs, found, F.coalesce(whole, mended))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the ids of all documents into sequences of 2048."""
    return packing.pack(docs, rank_file("byte_bpe_50k.tiktoken"))


def with_text(docs: DataFrame, found: DataFrame, text: Column) -> DataFrame:
    """``found`` with the columns of ``docs``, the new text and its length."""
    return found.withColumn("text", text).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_common_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("suffix-array dedup", drop_repeated_strings),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = documents(spark, data_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), "pipeline")
    return docs
