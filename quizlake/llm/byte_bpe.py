"""Byte-level BPE encoding and decoding of whole texts of any length.

A text longer than one chunk is cut into overlapping chunks that are split into
pre-tokens in parallel. A chunk may start inside a pre-token, so its first
boundaries can be wrong; from the first boundary that it shares with the chunk
before it, both agree. The text is cut there, and the pieces are encoded on
their own. Decoding concatenates the raw bytes of the ids.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizlake.llm.common import utf8
from quizlake.llm.vocabulary import SPLIT, encode, token_bytes

_SPLIT = regex.compile(SPLIT)
#: A match is settled once this many characters after it are known: contractions look two ahead.
_LOOK_AHEAD = 2


def boundaries(text: str, last: bool = True) -> list[int]:
    """Ends of the pre-tokens; of a chunk that is not its text's last, only those that more text cannot move."""
    ends = [m.end() for m in _SPLIT.finditer(text)]
    return ends if last else [e for e in ends if e + _LOOK_AHEAD <= len(text)]


def decode(path: str, ids: np.ndarray) -> bytes:
    return b"".join(map(token_bytes(path).__getitem__, ids.tolist()))


def _encoded(df: DataFrame, path: str, keys: list[str]) -> DataFrame:
    """``ids`` of each ``text`` beside the columns ``keys``."""
    def run(batches):
        for batch in batches:
            ids = [encode(path, text).tobytes() for text in batch.column("text").to_pylist()]
            yield pa.record_batch([*(batch.column(k) for k in keys), pa.array(ids, pa.binary())], [*keys, "ids"])

    schema = ", ".join(f"{k} {df.schema[k].dataType.simpleString()}" for k in keys)
    return df.select(*keys, "text").mapInArrow(run, f"{schema}, ids binary")


def encode_documents(docs: DataFrame, ranks_path: str, chunk: int = 32_768, overlap: int = 1_024,
                     id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Ids of every whole text, in parts: ``doc_id``, ``copy``, ``part``, ``ids``.

    The first table has the texts of one chunk, the second the parts of the others.

    ``ids`` holds little-endian unsigned 32-bit integers; the parts of a text in
    order give the ids of the whole text. Null and empty texts have one part
    without ids. ``copy`` tells apart rows that share an id: it is 0 for texts of
    one chunk, which are rows of their own, and a hash of the text for longer
    ones, which stand once for each repeat (``repeats``).
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    short = (texts.filter(F.char_length("text") <= chunk)
             .select("doc_id", F.lit(0).cast("long").alias("copy"), F.lit(0).alias("part"), F.lit(1).cast("long").alias("repeats"), utf8("text").alias("text")))
    keys = ["doc_id", "copy", "part", "repeats"]
    long = (texts.filter(F.char_length("text") > chunk).groupBy("doc_id", "text").agg(F.count("*").alias("repeats"))
            .select("doc_id", F.xxhash64("text").alias("copy"), "repeats", "text"))

    chunks = long.select("doc_id", "copy", F.explode(F.expr(f"sequence(0, cast((char_length(text) - 1) div {chunk} as int))")).alias("part"),
                         F.char_length("text").alias("n_chars"), "text")
    chunks = chunks.select("doc_id", "copy", "part", "n_chars", F.expr(f"substring(text, part * {chunk} + 1, {chunk + overlap})").alias("text"))

    @F.arrow_udf("head array<long>, tail array<long>")
    def edges(parts: pa.Array, n_chars: pa.Array, chunk_texts: pa.Array) -> pa.Array:
        """Boundaries in the parts of a chunk that it shares with its neighbours, counted from the text's start."""
        rows = []
        for part, n, text in zip(parts.to_pylist(), n_chars.to_pylist(), chunk_texts.to_pylist()):
            start = part * chunk
            ends = [start + e for e in boundaries(text, start + len(text) >= n)]
            rows.append({"head": [e for e in ends if e <= start + overlap], "tail": [e for e in ends if e > start + chunk]})
        return pa.array(rows, pa.struct([("head", pa.list_(pa.int64())), ("tail", pa.list_(pa.int64()))]))

    found = (chunks.repartition("doc_id", "copy", "part").withColumn("edges", edges("part", "n_chars", "text"))
             .groupBy("doc_id", "copy").agg(F.sort_array(F.collect_list(F.struct("part", "edges"))).alias("chunks")))
    # The first boundary that two neighbours share; without one (a pre-token
    # longer than the overlap) the text stays in one piece.
    cuts = found.select(F.col("doc_id").alias("_id"), F.col("copy").alias("_copy"), F.expr(
        "transform(sequence(2, size(chunks)), i -> array_min(array_intersect(chunks[i - 2].edges.tail, chunks[i - 1].edges.head)))").alias("cuts"))
    pieces = (long.join(cuts, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("copy") == F.col("_copy")))
              .withColumn("cuts", F.expr("if(exists(cuts, c -> c is null), array(0L), concat(array(0L), cuts))"))
              .select("*", F.posexplode("cuts").alias("part", "begin"))
              .withColumn("text", F.expr("substring(text, int(begin + 1), int(coalesce(try_element_at(cuts, part + 2), char_length(text)) - begin))"))
              .select(*keys, utf8("text").alias("text")))
    return _encoded(short, ranks_path, keys), _encoded(pieces.repartition("doc_id", "copy", "part"), ranks_path, keys)


def digest(whole: DataFrame, cut: DataFrame, ranks_path: str) -> DataFrame:
    """Per document: ``n_tokens`` and the SHA-256 of its ids and of its decoded bytes.

    Takes both tables of :func:`encode_documents`. Texts of one part are finished
    where they are; the parts of the others are sorted and streamed, so memory
    holds one part at a time.
    """
    def rows_of(done: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        columns = list(zip(*done)) or [()] * 4
        return pa.record_batch([pa.array(values, k) for values, k in zip(columns, (kind, pa.int64(), pa.string(), pa.string()))],
                               ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    def run(batches):
        open_text: tuple | None = None  # id, repeats, tokens so far, both hashes
        n = 0
        for batch in batches:
            done = []
            for doc, part, repeats, data in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "part", "repeats", "ids"))):
                if part == 0:
                    if open_text:
                        done += [finish(open_text, n)] * open_text[1]
                    open_text, n = (doc, repeats, hashlib.sha256(), hashlib.sha256()), 0
                n += len(data) // 4
                open_text[2].update(data)
                open_text[3].update(decode(ranks_path, np.frombuffer(data, "<u4")))
            yield rows_of(done, batch.schema.field("doc_id").type)
        if open_text:
            yield rows_of([finish(open_text, n)] * open_text[1], batch.schema.field("doc_id").type)

    def finish(text: tuple, n: int) -> tuple:
        return text[0], n, text[2].hexdigest(), text[3].hexdigest()

    schema = f"doc_id {whole.schema['doc_id'].dataType.simpleString()}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    cut = cut.repartition("doc_id", "copy").sortWithinPartitions("doc_id", "copy", "part")
    return whole.mapInArrow(run, schema).unionByName(cut.mapInArrow(run, schema))
