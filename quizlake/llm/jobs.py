"""The operators applied to whole tables, one job each.

Every job is a function of ``(spark, data_dir)``. The tokenizers' folder is the
one the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quizlake.llm import byte_bpe, cover_tree, jaccard_join, line_dedup, main_text, packing, phrase_fingerprint, quality, suffix_dedup, token_alignment, url_filter
from quizlake.llm.common import documents
from quizlake.llm.vocabulary import rank_file


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens; one row per piece with a checksum of its ids."""
    pieces = packing.pack(documents(spark, data_dir), rank_file("byte_bpe_50k.tiktoken"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded bytes."""
    path = rank_file("byte_bpe_multi_50k.tiktoken")
    return byte_bpe.digest(*byte_bpe.encode_documents(documents(spark, data_dir), path), path)


def drop_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that at least five documents share; line counts and a digest of what stays."""
    docs = line_dedup.drop_common_lines(documents(spark, data_dir).select("doc_id", "text"))
    return docs.select("doc_id", "lines.n_lines", "lines.n_dropped", F.sha2("lines.kept", 256).alias("kept_sha256"))


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and compare it with an edited copy and with the next document."""
    return phrase_fingerprint.compare_with_next(documents(spark, data_dir))


def good_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = documents(spark, data_dir, "labels")
    return labels.select(F.col("doc_id").alias("id"), (F.col("quality") == 1).alias("good"))


def choose_good_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance weight of every document and whether it is drawn."""
    docs = quality.resample(documents(spark, data_dir).select("doc_id", "text"), good_labels(spark, data_dir))
    return docs.select("doc_id", "quality.*")


def group_near_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose sets of three-word shingles are at least 90 % alike."""
    groups = jaccard_join.near_groups(documents(spark, data_dir), words=3, percent=90)
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))


def group_near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links of every vector at a cosine of at least 0.9, and its group."""
    groups = cover_tree.near_vectors(documents(spark, data_dir, "embeddings"))
    return groups.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
                         F.col("id").eqNullSafe(F.col("component")).alias("kept"))


def drop_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all strings of 200 bytes that occur twice; sizes and a digest of what stays."""
    docs = suffix_dedup.drop_repeats(documents(spark, data_dir).select("doc_id", "text"))
    return docs.select("doc_id", "repeats.n_bytes", "repeats.n_removed", "repeats.n_spans", F.sha2("repeats.kept", 256).alias("kept_sha256"))


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page and its length in code points."""
    pages = main_text.extract(documents(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


#: Domains and starts of paths that the crawl takes or leaves.
SITE_RULES = [
    ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"), ("net", "/fr/", "block"),
]


def judge_pages(pages: DataFrame, redirects: DataFrame) -> DataFrame:
    """Allow or block every page by :data:`SITE_RULES`, also under its other addresses.

    These are named by ``redirects`` and by the links that pages declare.
    """
    rules = pages.sparkSession.range(1).select(F.inline(F.array(*(
        F.struct(F.lit(host).alias("host"), F.lit(path).alias("path"), F.lit(verdict).alias("verdict")) for host, path, verdict in SITE_RULES))))
    links = url_filter.declared_links(pages).unionByName(redirects.select("source", "target"))
    return url_filter.judge(pages.select("page_id", "url"), rules, links).select("page_id", "filter.*")


def align_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the tokens of a byte-level and a sentence-piece tokenizer in every document."""
    return token_alignment.align(documents(spark, data_dir), rank_file("byte_bpe_50k.tiktoken"), rank_file("piece_bpe_32k.model"))
