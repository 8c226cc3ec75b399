"""Choice of good documents by importance resampling.

Two generative models of hashed byte n-grams are counted: one of labelled good
documents (the target) and one of the whole corpus (raw). A document's weight is
the ratio of its likelihoods under the two, for a text of a standard length. The k documents with the greatest
weights, each perturbed by Gumbel noise, are a sample without replacement that
is drawn in proportion to the weights.
"""

from __future__ import annotations

import operator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quizlake.llm.common import fresh, stored, utf8

BUCKETS = 1 << 16
#: n-grams of the text that a weight is stated for. Without it, a slight difference in
#: the mix of languages would outweigh everything else in a long document. The longer
#: it is, the less the noise decides who is drawn.
STANDARD_LENGTH = 32


def n_grams(text: bytes) -> np.ndarray:
    """Bucket of every byte trigram, and of every word pair that repeats a word (all in bucket 0).

    The text counts as set between two blanks.
    """
    data = np.frombuffer(b"  " + text + b" ", np.uint8).astype(np.uint32)
    code = data[:-2] | data[1:-1] << np.uint32(8) | data[2:] << np.uint32(16)
    words = text.split()
    repeats = sum(map(operator.eq, words, words[1:]))
    return np.concatenate([(code * np.uint32(2654435761)) >> np.uint32(16), np.zeros(repeats, np.uint32)]).astype(np.int64)


def count_models(docs: DataFrame, sample: DataFrame, id_col: str, text_col: str) -> np.ndarray:
    """Counts per bucket: a row of the raw corpus and a row of the target."""
    good = sample.filter("good").select(F.col("id").alias("_good"))
    rows = docs.select(F.col(id_col).alias("id"), utf8(text_col).alias("text")).join(
        F.broadcast(good), F.col("id") == F.col("_good"), "left")  # the sample is bounded

    def run(batches):
        counts = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            texts, good = batch.column("text").to_pylist(), batch.column("_good").to_pylist()
            for text, known in zip(texts, good):
                found = np.bincount(n_grams(text), minlength=BUCKETS)
                counts[0] += found
                if known is not None:
                    counts[1] += found
        at = counts[0].nonzero()[0]
        yield pa.record_batch([pa.array(at), pa.array(counts[0][at]), pa.array(counts[1][at])], ["bucket", "raw", "target"])

    counts = np.zeros((2, BUCKETS))
    for bucket, raw, target in (rows.mapInArrow(run, "bucket long, raw long, target long").groupBy("bucket")
                                .agg(F.sum("raw"), F.sum("target")).collect()):  # BUCKETS rows at most
        counts[:, bucket] = raw, target
    return counts


def log_ratio(counts: np.ndarray, smoothing: float = 0.5) -> np.ndarray:
    """Log of target over raw probability per bucket."""
    shares = (counts + smoothing) / (counts + smoothing).sum(axis=1, keepdims=True)
    return np.log(shares[1] / shares[0])


def weigher(ratio: np.ndarray):
    """A column function: log importance weight of a text."""
    @F.arrow_udf("double")
    def weigh(texts: pa.Array) -> pa.Array:
        return pa.array([float(ratio[n_grams(text)].mean()) * STANDARD_LENGTH for text in texts.to_pylist()], pa.float64())

    return weigh.asNondeterministic()  # keeps Spark from running it again for each use of its column


def gumbel(key: Column, seed: int) -> Column:
    """Standard Gumbel noise that depends on the key and the seed alone."""
    uniform = (F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return -F.log(-F.log(uniform))


def kth_largest(values: DataFrame, column: str, k: int, few: int = 10_000) -> float:
    """The k-th largest value, found by ever finer histograms; at most ``few`` values reach the driver."""
    low, high, n = values.agg(F.min(column), F.max(column), F.count(column)).first()
    if k >= n:
        return float("-inf")
    while True:
        inside = values.filter(F.col(column).between(low, high))
        above = values.filter(F.col(column) > high).count()
        step = (high - low) / 1024
        bins = inside.groupBy(F.floor((F.col(column) - low) / (step or 1.0)).alias("bin")).agg(
            F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).orderBy(F.desc("bin")).collect()
        for found in bins:
            if above + found["n"] >= k:
                break
            above += found["n"]
        if found["low"] == found["high"]:
            return found["low"]
        if found["n"] <= few:
            rows = values.filter(F.col(column).between(found["low"], found["high"])).orderBy(F.desc(column)).select(column).collect()
            return rows[k - above - 1][0]
        low, high = found["low"], found["high"]


def best_cut(good: np.ndarray, bad: np.ndarray) -> float:
    """The least weight to keep, so that the fewest labelled documents fall on the wrong side."""
    cuts = np.sort(np.concatenate([good, bad]))
    wrong = np.searchsorted(np.sort(good), cuts) + len(bad) - np.searchsorted(np.sort(bad), cuts)
    return float(cuts[wrong.argmin()])


def resample(docs: DataFrame, labels: DataFrame, keep: int | None = None, max_labels: int = 50_000, seed: int = 0,
             id_col: str = "doc_id", text_col: str = "text", result: str = "quality") -> DataFrame:
    """Add the struct ``result``: ``log_weight``, ``key`` (weight plus noise) and ``kept``.

    ``labels`` has ``id`` and boolean ``good``; at most ``max_labels`` of them are
    used, chosen by hash. The target model is fitted on the good ones, the raw
    model on all documents. ``keep`` is the number of documents to draw. By
    default it is the number of documents above the weight that best divides the
    labelled good from the labelled bad ones.

    All columns and rows stay. A null text weighs as much as an empty one. Rows
    that share id and text share their key, and rows that tie with the k-th key
    are all kept. Everything is kept if no document is labelled good, or if none
    is labelled bad and ``keep`` is not given. A column named like ``result`` is
    replaced.
    """
    sample = stored(labels.filter("id is not null and good is not null").groupBy("id").agg(F.min("good").alias("good"))
                    .orderBy(F.xxhash64("id"), "id").limit(max_labels), "quality-labels")
    weigh = weigher(log_ratio(count_models(docs, sample, id_col, text_col)))
    weight, noise = fresh(docs, "log_weight"), gumbel(F.col(id_col), seed)

    scores = stored(docs.select(F.col(id_col).alias("id"), weigh(utf8(text_col)).alias("weight"))
                    .withColumn("key", F.col("weight") + F.coalesce(gumbel(F.col("id"), seed), F.lit(0.0))), "quality-scores")
    known = scores.join(F.broadcast(sample), "id").select("good", "weight").toPandas()  # max_labels rows, for unique ids
    good, bad = (known.weight[known.good == x].to_numpy() for x in (True, False))
    if keep is None:
        keep = scores.filter(F.col("weight") >= best_cut(good, bad)).count() if len(good) and len(bad) else None
    least = float("-inf") if keep is None or not len(good) else kth_largest(scores, "key", keep) if keep else float("inf")
    return docs.withColumn(weight, weigh(utf8(text_col))).withColumn(result, F.struct(
        F.col(weight).alias("log_weight"), (F.col(weight) + noise).alias("key"),
        (F.col(weight) + noise >= least).alias("kept"))).drop(weight)
