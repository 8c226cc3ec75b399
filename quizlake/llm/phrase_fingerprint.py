"""Fingerprints of documents from the phrases of a Lempel-Ziv parse.

A text is parsed from left to right into the shortest phrases not seen before,
as a dictionary compressor does. Texts that compress well together share many
phrases, so the minimum-hash signature of the phrase set estimates how alike two
texts are.
"""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizlake.llm.common import utf8

_ODD = np.random.default_rng(7).integers(0, 1 << 31, 256, np.uint32) * np.uint32(2) + np.uint32(1)


def extend(seen: set[bytes], text: bytes, start: int = 0) -> tuple[list[bytes], int]:
    """Parse ``text`` from ``start`` on; the new phrases, which are added to ``seen``, and where the unfinished last one starts."""
    new: list[bytes] = []
    for end in range(start + 1, len(text) + 1):
        phrase = text[start:end]
        if phrase not in seen:
            seen.add(phrase)
            new.append(phrase)
            start = end
    return new, start


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint32(16)) * np.uint32(0x85EBCA6B)
    x = (x ^ x >> np.uint32(13)) * np.uint32(0xC2B2AE35)
    return x ^ x >> np.uint32(16)


def minima(phrases: list[bytes], size: int = 128) -> np.ndarray:
    """Minimum of each of ``size`` hash functions over the phrases."""
    hashes = _mix(np.fromiter(map(zlib.crc32, phrases), np.uint32, len(phrases)))
    least = np.full(size, 0xFFFFFFFF, np.uint32)
    for part in np.split(hashes, range(4096, len(hashes), 4096)):
        if len(part):
            np.minimum(least, (part[:, None] * _ODD[:size]).min(axis=0), out=least)
    return least


def seal(least: np.ndarray) -> bytes:
    """A fingerprint: one byte for each minimum."""
    return _mix(least).astype(np.uint8).tobytes()


def fingerprint(text: bytes) -> bytes:
    """Fingerprint of a text; none for an empty one."""
    return seal(minima(extend(set(), text)[0])) if text else b""


class Edited:
    """Fingerprints of a text and of a copy with another end; what both start with is parsed once."""

    def __init__(self, text: bytes, shared: int):
        self.seen: set[bytes] = set()
        start, self.begin = extend(self.seen, text[:shared])
        end, _ = extend(self.seen, text, self.begin)
        self.start = minima(start)
        self.own = seal(np.minimum(self.start, minima(end))) if text else b""
        self.seen.difference_update(end)

    def copy(self, text: bytes) -> bytes:
        """Fingerprint of a text with the shared start; may be asked for once."""
        return seal(np.minimum(self.start, minima(extend(self.seen, text, self.begin)[0]))) if text else b""


def likeness(a: bytes, b: bytes) -> float:
    """Estimated share of common phrases, 0 to 1; two empty texts are alike."""
    if not a or not b:
        return float(a == b)
    equal = np.mean(np.frombuffer(a, np.uint8) == np.frombuffer(b, np.uint8))
    return float(max(0.0, (equal - 1 / 256) / (1 - 1 / 256)))  # bytes agree by chance once in 256


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the column ``fingerprint`` (hex); a null text counts as empty."""
    @F.arrow_udf("string")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(text).hex() for text in texts.to_pylist()], pa.string())

    return docs.withColumn("fingerprint", run(utf8(text_col)))


def blocks_in_order(docs: DataFrame, blocks: int, id_col: str, text_col: str) -> DataFrame:
    """Documents in blocks of descending ids, each block ended by its successor's first document.

    Columns ``block``, ``tail`` (whether the row only ends the block), ``id`` and
    ``text``. The driver holds one id per block. Null ids come last.
    """
    rows = docs.select(F.col(id_col).alias("id"), utf8(text_col).alias("text"))
    cuts = sorted(set(rows.approxQuantile("id", [i / blocks for i in range(1, blocks)], 0.1 / blocks)))
    above = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut < F.col("id"))) if cuts else F.lit(0)
    block = F.when(F.col("id").isNull(), len(cuts) + 1).otherwise(len(cuts) - above)
    firsts = rows.select("id", block.alias("block")).groupBy("block").agg(F.max("id").alias("id")).orderBy("block").collect()
    # The first document of each block also ends the block before it; the first block follows the last.
    ends = F.lit(None).cast("int")
    for at, first in enumerate(firsts):
        ends = F.when(F.col("id").eqNullSafe(F.lit(first["id"])), firsts[at - 1]["block"]).otherwise(ends)
    places = F.array(F.struct(block.alias("block"), F.lit(False).alias("tail")), F.struct(ends.alias("block"), F.lit(True).alias("tail")))
    return rows.select(F.inline(F.filter(places, lambda place: place["block"].isNotNull())), "id", "text")


def compare_with_next(docs: DataFrame, blocks: int | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text, an edited copy of it, and compare both with it.

    The edited copy ends with the start of the next document in descending order
    of ids (the first follows the last) instead of its own last third. Returns
    ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``. Null texts are
    empty; rows that share an id stand in the order of their texts; a lone
    document is its own successor; an empty table gives no rows. The documents are
    streamed in order in ``blocks`` ranges of ids, by default one per shuffle
    partition.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    blocks = blocks or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    types = [None, pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]

    def run(batches):
        last = None  # the document that waits for its successor
        for batch in batches:
            rows = []
            for block, tail, doc, text in zip(*(batch.column(i).to_pylist() for i in range(4))):
                if last and last[0] != block:
                    last = None
                if tail and not last:
                    continue
                chars = text.decode("utf-8", "replace")
                cut = len(chars) // 3
                kept = chars[:len(chars) - cut].encode()
                parsed = Edited(text, len(kept))
                if last:
                    _, before, n_chars, n_cut, start, its = last
                    edited = start + chars[:n_cut].encode()
                    changed = its.copy(edited)
                    rows.append((before, n_chars, hashlib.sha256(edited).hexdigest(), its.own.hex(), changed.hex(),
                                 likeness(its.own, changed), likeness(its.own, parsed.own)))
                last = None if tail else (block, doc, len(chars), cut, kept, parsed)
            columns = list(zip(*rows)) or [()] * 7
            yield pa.record_batch([pa.array(v, t or batch.schema.field("id").type) for v, t in zip(columns, types)], names)

    return (blocks_in_order(docs, blocks, id_col, text_col).repartition("block")
            .sortWithinPartitions("block", "tail", F.desc_nulls_last("id"), "text")
            .mapInArrow(run, f"doc_id {kind}, n_chars long, edited_sha256 string, fingerprint string, "
                             "edited_fingerprint string, near_edited double, near_next double"))
