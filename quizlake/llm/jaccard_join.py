"""Groups of documents whose sets of word n-grams are nearly equal.

Candidates come from PartEnum signatures. Sets are put into bands of similar
size, each with its own division of the feature domain into small parts. If two
sets differ in at most k features, at most k parts differ, so of the first k + 1
parts in which a set has features, one is equal in both. Each signature is the
hash of the features in one part. Candidates are then compared exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizlake.llm.common import stored, utf8
from quizlake.llm.components import connected_components

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
#: Sets up to this size have prefix signatures, as their subparts would often be empty.
SMALL = 16
SKETCH = 16
_ODD = np.random.default_rng(11).integers(0, 1 << 31, SKETCH, np.uint32) * np.uint32(2) + np.uint32(1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ x >> np.uint64(33)


def shingles(text: bytes, n: int) -> np.ndarray:
    """Sorted hashes of the distinct word n-grams; the whole sequence if it is shorter, nothing without words."""
    words = text.translate(_LOWER).split()  # bytes.split() splits at ASCII white space
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = min(n, len(words))
    total = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        total = _mix(total + hashes[i:len(words) - n + 1 + i])
    return np.unique(total)


def signatures(features: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of which two sets share one if ``100 * intersection >= percent * union``.

    Such sets differ in at most ``differ`` features, so no set needs more than one
    signature beyond that in a band. There are a quarter more parts than that for
    the largest sets, as some have no features; a set with features in too few
    parts signs all of them, and a pair that differs in every one is a rarity.
    """
    size, least = len(features), percent / 100
    differ = size * (100 - percent) // percent
    found = []
    if 0 < size <= SMALL / least:
        found.append(_mix(features[:size - math.ceil(least * size - 1e-9) + 1]))
    low, band = SMALL + 1.0, 1
    while size > SMALL and low * least <= size:
        high = low / least ** 3
        if size < high:  # in this band, or so near below it that a partner may be in it
            parts = math.ceil(1.25 * high * (1 - least) / least) + 1
            own = _mix(features + np.uint64(band))
            at = ((own >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)
            sums = np.zeros(parts, np.uint64)
            np.add.at(sums, at, own)
            used = np.flatnonzero(np.bincount(at, minlength=parts))[:differ + 1]
            found.append(_mix(_mix(sums[used] + used.astype(np.uint64) + np.uint64(band << 32))))
        low, band = high, band + 1
    return np.unique(np.concatenate(found)) if found else np.empty(0, np.uint64)


def sketch(features: np.ndarray) -> bytes:
    """A short minimum-hash signature, to tell apart candidates that share a passage only."""
    if not len(features):
        return bytes(SKETCH)
    least = np.full(SKETCH, 0xFFFFFFFF, np.uint32)
    values = (features >> np.uint64(32)).astype(np.uint32)
    for part in np.split(values, range(65_536, len(values), 65_536)):
        np.minimum(least, (part[:, None] * _ODD).min(axis=0), out=least)
    return _mix(least.astype(np.uint64)).astype(np.uint8).tobytes()


def describe(docs: DataFrame, words: int, percent: int, id_col: str, text_col: str) -> DataFrame:
    """Per row: ``id``, ``n`` features, a hash of the ``whole`` set, its ``sketch`` and ``signatures``."""
    def run(batches):
        for batch in batches:
            n, whole, sketches, signed = [], [], [], []
            for text in batch.column("text").to_pylist():
                features = shingles(text, words)
                n.append(len(features))
                whole.append(xxhash.xxh3_128_digest(features.tobytes()))
                sketches.append(sketch(features))
                signed.append(signatures(features, percent).view(np.int64))
            ends = np.cumsum([0, *map(len, signed)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*signed, np.empty(0, np.int64)])))
            yield pa.record_batch([batch.column("id"), pa.array(n, pa.int64()), pa.array(whole, pa.binary()), pa.array(sketches, pa.binary()), lists],
                                  ["id", "n", "whole", "sketch", "signatures"])

    return docs.select(F.col(id_col).cast("long").alias("id"), utf8(text_col).alias("text")).mapInArrow(
        run, "id long, n long, whole binary, sketch binary, signatures array<long>")


#: Equal bytes of two sketches from which on one document can stand for another, and from which on they may have a partner in common.
SAME, NEAR = 9, 5


def link_to_leaders(ids: np.ndarray, sketches: np.ndarray, leaders: list[tuple[int, np.ndarray]]) -> list[tuple[int, int]]:
    """Link documents that share a signature to leaders like them; the first without one becomes a leader.

    Two documents over the threshold end up linked to a common leader, or by way
    of their leaders, with as many comparisons as there are documents times leaders.
    """
    edges, waiting, known = [], np.ones(len(ids), bool), 0
    while True:
        if known == len(leaders):
            if not waiting.any():
                return edges
            first = int(waiting.argmax())
            leaders.append((int(ids[first]), sketches[first]))
        leader, own = leaders[known]
        equal = (sketches == own).sum(axis=1)
        edges += [(leader, int(i)) for i in ids[equal >= NEAR] if i != leader]
        waiting &= equal < SAME
        known += 1


def stars(edges: np.ndarray) -> np.ndarray:
    """The fewest edges that connect the same ids: one from the least id of each component to every other."""
    ids, at = np.unique(edges, return_inverse=True)
    at, root = at.reshape(-1, 2), np.arange(len(ids))
    while True:
        ends = root[at]
        least, lower = ends.min(axis=1), root.copy()
        np.minimum.at(lower, ends[:, 0], least)
        np.minimum.at(lower, ends[:, 1], least)
        lower = lower[lower]
        if (lower == root).all():
            return np.column_stack([ids[root], ids])[root < np.arange(len(ids))]
        root = lower


#: Edges that a task collects before it reduces them to stars.
EDGES = 1 << 19


def candidate_links(described: DataFrame) -> DataFrame:
    """Edges ``(a, b)`` that connect all documents which share a signature and are roughly alike.

    Only the connections matter, so a task sends one edge for each of its
    documents, in however many signatures and to however many leaders it is linked.
    """
    rows = described.filter("id is not null").select(F.explode("signatures").alias("signature"), "id", "sketch")

    def run(batches):
        current, leaders, found, waiting = None, [], np.empty((0, 2), np.int64), 0
        for batch in batches:
            signature, ids = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("signature", "id"))
            if not len(ids):
                continue
            sketches = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint8).reshape(-1, SKETCH)
            starts = np.concatenate([[0], np.flatnonzero(signature[1:] != signature[:-1]) + 1, [len(ids)]])
            sizes = np.diff(starts)
            edges = []
            for i in np.flatnonzero((sizes > 1) | (np.arange(len(sizes)) == 0) | (np.arange(len(sizes)) == len(sizes) - 1)):
                start, end = starts[i], starts[i + 1]
                if signature[start] != current:
                    current, leaders = signature[start], []
                edges += link_to_leaders(ids[start:end], sketches[start:end], leaders)
            found = np.concatenate([found, np.array(edges, np.int64).reshape(-1, 2)])
            if len(found) - waiting > EDGES:
                found = stars(found)
                waiting = len(found)
                if waiting > EDGES:
                    yield pa.record_batch([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])
                    found, waiting = found[:0], 0
        found = stars(found)
        yield pa.record_batch([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

    return rows.repartition("signature").sortWithinPartitions("signature", "id").mapInArrow(run, "a long, b long")


def links_within(ids: np.ndarray, sets: list[np.ndarray], percent: int, first: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Edges that connect all sets over the threshold as directly comparing every pair would.

    ``first`` marks the rows of one of two blocks; then only pairs across are compared.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    _, features = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    marked, component, edges = np.zeros(features.max() + 1, np.int32), np.arange(len(order)), []
    for at in range(len(order) - 1):
        # Partners of at least this size; none can be larger than the size over the threshold.
        end = int(np.searchsorted(sizes, sizes[at] * 100 // percent, "right"))
        if end <= at + 1:
            continue
        own = features[starts[at]:starts[at + 1]]
        marked[own] = 1
        shared = np.add.reduceat(marked[features[starts[at + 1]:starts[end]]], starts[at + 1:end] - starts[at + 1])
        marked[own] = 0
        like = 100 * shared >= percent * (sizes[at] + sizes[at + 1:end] - shared)
        if first is not None:
            like &= first[order[at]] != first[order[at + 1:end]]
        for other in np.unique(component[at + 1:end][like]):
            if other != component[at]:
                edges.append((int(ids[order[component[at]]]), int(ids[order[other]])))
                component[component == other] = component[at]
    return edges


def near_groups(docs: DataFrame, words: int = 5, percent: int = 80, block: int = 4_096,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``n_shingles`` and ``component``: the least id reachable by links.

    Two documents are linked if ``100 * intersection >= percent * union`` of their
    distinct word ``words``-grams (ASCII lower-cased, split at ASCII white space).
    A document with fewer words has its whole sequence as one feature; one without
    words has no features and no links. Rows that share an id are one document
    with the links of each row, and stand once for each row; a null id has no
    links. Equal sets are compared once. Groups of candidates over ``block``
    distinct sets are compared in pairs of blocks.
    """
    described = stored(describe(docs, words, percent, id_col, text_col), "shingles")
    copies = described.filter("n > 0 and id is not null").groupBy("whole").agg(F.min("id").alias("first"))
    firsts = copies.select(F.col("first").alias("id")).distinct()
    same = described.filter("n > 0").select("id", "whole").join(copies, "whole").select(F.col("first").alias("a"), F.col("id").alias("b"))

    # Equal sets share all signatures, so one of them finds the candidates of all.
    once = described.join(copies.withColumnRenamed("whole", "_whole"), (F.col("whole") == F.col("_whole")) & (F.col("id") == F.col("first")), "left_semi")
    families = connected_components(candidate_links(once)).join(firsts, "id", "left_semi")
    sizes = families.groupBy("component").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"), F.count("*").alias("members")).filter("members > 1")
    # Of a family in several blocks, each pair of blocks is a group of its own.
    members = (families.join(sizes, "component").withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
               .select("id", "component", "own", F.explode(F.expr("sequence(0, blocks - 1)")).alias("other"))
               .select(F.col("id").alias("_id"), "component", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), utf8(text_col).alias("text"))

    def compare(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        own, low, high = (table.column(c).to_numpy() for c in ("own", "low", "high"))
        sets = [shingles(text, words) for text in table.column("text").to_pylist()]
        edges = np.array(links_within(ids, sets, percent, own == low if low[0] != high[0] else None), np.int64).reshape(-1, 2)
        return pa.table({"a": edges[:, 0], "b": edges[:, 1]})

    # The members grow with the corpus, so they are never broadcast.
    links = (texts.join(members.hint("merge"), F.col("id") == F.col("_id")).drop("_id").filter(F.length("text") > 0)
             .groupBy("component", "low", "high").applyInArrow(compare, "a long, b long"))
    groups = connected_components(links.unionByName(same))
    return (described.select("id", "n").join(groups.withColumnRenamed("id", "_id"), F.col("id") == F.col("_id"), "left")
            .select("id", F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component")))
