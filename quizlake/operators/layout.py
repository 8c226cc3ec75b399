"""Physical layouts that let scans skip data: date partitioning, Z-order
clustering and compaction. Each writes to a new location (an existing one is
an error) and leaves the source untouched."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quizlake.functions import z_interleave


def write_partitioned(df: DataFrame, path: str, date_col: str) -> None:
    """One folder per value of ``date_col``. Spark evens out the tasks by measured
    size: small dates share one, and a busy date is split over several, so files
    stay alike however much data there is."""
    df.hint("rebalance", F.col(date_col)).write.partitionBy(date_col).parquet(path)


def z_order_key(df: DataFrame, a: str, b: str, bits: int = 10, rel_err: float = 0.001,
                stats: DataFrame | None = None) -> DataFrame:
    """Adds ``_z``: Morton order of the quantile ranks of ``a`` and ``b``.

    ``stats`` (default ``df``) is where the quantiles are measured; pass a cheap
    scan holding the same two columns to avoid computing ``df`` twice.

    Raw ids are sparse, so each column is first mapped to one of ``2**bits``
    buckets by its approximate quantiles (a bounded list of ``2**bits - 1``
    boundaries comes back to the driver; the lookup is a binary search in the
    JVM), then the two bucket numbers are bit-interleaved with built-in
    expressions.
    """
    from pyspark.ml.feature import Bucketizer

    k = 2 ** bits
    probs = [i / k for i in range(1, k)]
    qa, qb = (stats if stats is not None else df).approxQuantile([a, b], probs, rel_err)
    out = df.withColumn("_za", F.col(a).cast("double")).withColumn("_zb", F.col(b).cast("double"))
    for src, qs, dst in (("_za", qa, "_ba"), ("_zb", qb, "_bb")):
        splits = [float("-inf"), *sorted(set(float(x) for x in qs)), float("inf")]
        out = Bucketizer(splits=splits, inputCol=src, outputCol=dst, handleInvalid="keep").transform(out)
    out = out.withColumn("_z", z_interleave(F.least(F.col("_ba"), F.lit(k - 1)),
                                            F.least(F.col("_bb"), F.lit(k - 1)), bits))
    return out.drop("_za", "_zb", "_ba", "_bb")


def write_z_ordered(df: DataFrame, path: str, a: str, b: str, key: str, rows_per_file: int = 4_000_000,
                    min_files: int = 8, stats: DataFrame | None = None) -> None:
    """Cluster rows on ``a`` and ``b`` together: range-partition on the Z value, then
    on the unique ``key`` (which splits a pair with very many rows), into files, sort each file by it. Parquet writes per-row-group min/max
    statistics, which a filter on either column then uses to skip files. The number of files
    follows the number of rows, which is counted in ``stats`` if given."""
    n = max(min_files, -(-(stats if stats is not None else df).count() // rows_per_file))
    z = z_order_key(df, a, b, stats=stats)
    (z.repartitionByRange(n, "_z", key).sortWithinPartitions("_z").drop("_z")
      .write.parquet(path))


def compact(spark: SparkSession, source: DataFrame, target: str, n_files: int, key: str) -> None:
    """Rewrite ``source`` as exactly ``n_files`` files at ``target``. Ranges
    of the unique ``key`` hold equally many rows, so no file is left out."""
    if n_files < 1:
        raise ValueError("n_files must be at least 1")
    (source.repartitionByRange(n_files, key).write
           .option("maxRecordsPerFile", 0).parquet(target))
