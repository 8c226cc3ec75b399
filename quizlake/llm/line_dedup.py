"""Removal of lines that many documents share, such as menus and licence notes.

Lines are normalised, hashed and exploded; distinct documents are counted per
hash; frequent lines are dropped and each text is put together again from the
lines that stay, in their order.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizlake.llm.common import fresh, stored, utf8

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_BLANKS = b" \t\n\x0b\x0c\r"


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """128-bit hash of the trimmed, ASCII lower-cased line; None if it is short."""
    key = line.strip(_BLANKS)
    if len(key) < min_chars or (len(key) < 4 * min_chars and len(key.decode("utf-8", "replace")) < min_chars):
        return None
    return xxhash.xxh3_128_digest(key.translate(_LOWER))


def drop_common_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5,
                      id_col: str = "doc_id", text_col: str = "text", result: str = "lines") -> DataFrame:
    """Drop every line of ``min_chars`` code points or more that ``min_docs``
    distinct ids hold, except in the document with the largest id among them.

    Returns all columns of ``docs`` plus the struct ``result`` with ``kept``
    (the text without those lines), ``n_lines`` and ``n_dropped``. A null or
    empty text is one empty line. Rows that share an id are one document. Rows
    without an id are not counted as documents, but lose common lines too. An
    input column named like ``result`` is replaced.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lines = [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = {line_key(x, min_chars) for x in text.split(b"\n")} - {None}
                ids += [doc] * len(found)
                lines += found
            yield pa.record_batch([pa.array(ids, batch.schema.field(0).type), pa.array(lines, pa.binary())], ["doc", "line"])

    lines = docs.select(F.col(id_col).alias("doc"), utf8(text_col).alias("text")).mapInArrow(keys, f"doc {id_type}, line binary")
    # Written, so that the join below shuffles both sides and can split a line that very many documents hold.
    common = stored(lines.groupBy("line").agg(F.count_distinct("doc").alias("n"), F.max("doc").alias("keeper"))
                    .filter(F.col("n") >= min_docs).select("line", "keeper"), "common-lines")
    drops = (lines.join(common, "line").filter(~F.col("doc").eqNullSafe(F.col("keeper")))
             .groupBy(F.col("doc").alias("_of")).agg(F.collect_set("line").alias("_drops")))

    @F.arrow_udf("kept string, n_lines long, n_dropped long")
    def rebuild(texts: pa.Array, dropped: pa.Array) -> pa.Array:
        kept, n_lines, n_dropped = [], [], []
        for text, drop in zip(texts.to_pylist(), dropped.to_pylist()):
            parts = text.split(b"\n")
            if drop:
                gone = set(drop)
                stay = [x for x in parts if line_key(x, min_chars) not in gone]
            else:
                stay = parts
            kept.append(b"\n".join(stay))
            n_lines.append(len(parts))
            n_dropped.append(len(parts) - len(stay))
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())],
            ["kept", "n_lines", "n_dropped"])

    of, gone = fresh(docs, "_of"), fresh(docs, "_drops")
    drops = drops.select(F.col("_of").alias(of), F.col("_drops").alias(gone))
    return (docs.join(drops, F.col(id_col).eqNullSafe(F.col(of)), "left")
            .withColumn(result, rebuild(utf8(text_col), F.col(gone))).drop(of, gone))
