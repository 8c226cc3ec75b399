"""Near-duplicate vectors by cosine, found exactly with cover trees.

Vectors are dealt to blocks around pivots. Each block holds a cover tree: nested
levels of nodes whose radii halve, down to nodes so small that all their members
are linked to each other. Two trees are walked together. A pair of nodes whose
balls are too far apart is dropped whole, a pair close enough is linked whole,
and only what lies between is compared vector by vector. Trees meet where they
are read: no copies of them are written for the pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from quizlake.llm.common import stored
from quizlake.llm.components import connected_components

LEVELS = 3
#: Distances this close to a bound are not decided by the bound.
_SLACK = 1e-9
#: The same for cosines in single precision.
_COARSE = 1e-5


def distance(cosine):
    """Distance of unit vectors with this cosine."""
    return np.sqrt(np.maximum(0.0, 2.0 - 2.0 * cosine))


def directions(points: np.ndarray) -> np.ndarray:
    """Unit vectors in double precision."""
    points = points.astype(np.float64)
    points /= np.abs(points).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def usable(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Positions and values of the vectors that have a direction: no nulls, finite, not zero."""
    at = np.flatnonzero(pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False))
    if len(at):
        lengths = pc.list_value_length(vectors.take(pa.array(at))).to_numpy(zero_copy_only=False)
        values = vectors.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False)  # a null becomes NaN
        largest = np.maximum.reduceat(np.abs(values), np.cumsum(lengths) - lengths)
        at = at[np.isfinite(largest) & (largest > 0)]
    return at, vectors.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False).reshape(len(at), -1 if len(at) else 0)


def unit(vectors: list) -> tuple[np.ndarray, np.ndarray]:
    """Positions and directions of the usable vectors."""
    at, points = usable(pa.array(vectors, pa.list_(pa.float64())))
    return at, directions(points) if len(at) else points


class CoverTree:
    """Points in an order that keeps each node's members together.

    ``nodes[level]`` has a row per node: first member, end, and the node's radius
    around its first member. Radii are at most ``reach * 2``, ``reach`` and half of it.
    """

    def __init__(self, ids: np.ndarray, points: np.ndarray, nodes: list[np.ndarray]):
        self.ids, self.points, self.nodes = ids, points, nodes

    def alone(self) -> np.ndarray:
        """Which top nodes have one member."""
        return self.nodes[0][:, 1] - self.nodes[0][:, 0] == 1

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray, reach: float) -> CoverTree:
        order, nodes = [], [[] for _ in range(LEVELS)]

        def cover(members: np.ndarray, level: int) -> None:
            radius, rest = reach * 2.0 ** (1 - level) - _SLACK, points[members]
            while len(members):
                far = distance(rest @ rest[0])
                far[0] = 0.0
                near = far <= radius
                start, own = len(order), members[near]
                if level + 1 < LEVELS and len(own) > 1:
                    cover(own, level + 1)
                else:
                    order.extend(own)
                    for below in range(level + 1, LEVELS):
                        nodes[below].append((start, len(order), 0.0 if len(own) == 1 else far[near].max()))
                nodes[level].append((start, len(order), far[near].max()))
                members, rest = members[~near], rest[~near]

        lonely = isolated(points, 1 - (reach * 2) ** 2 / 2)
        cover(np.flatnonzero(~lonely), 0)
        for member in np.flatnonzero(lonely):
            for level in nodes:
                level.append((len(order), len(order) + 1, 0.0))
            order.append(member)
        order = np.array(order, np.int64)
        return cls(ids[order], points[order], [np.array(level, float).reshape(-1, 3) for level in nodes])

    def children(self, level: int, node: np.ndarray) -> np.ndarray:
        below = self.nodes[level + 1]
        return below[np.searchsorted(below[:, 0], node[0]):np.searchsorted(below[:, 0], node[1])]


def isolated(points: np.ndarray, least: float) -> np.ndarray:
    """Which points have no other at this cosine; one close to it may count as near."""
    coarse, found = points.astype(np.float32), np.empty(len(points), bool)
    for at in range(0, len(points), 512):
        cosine = coarse[at:at + 512] @ coarse.T
        rows = np.arange(len(cosine))
        cosine[rows, rows + at] = -np.inf
        found[at:at + 512] = cosine.max(axis=1) < least - _COARSE
    return found


def heads(points: np.ndarray) -> np.ndarray:
    """The first components and the length of the rest: their products are never below the cosines."""
    first = points[:, :-(-points.shape[1] * 7 // 16)]
    return np.column_stack([first, np.sqrt(np.maximum(0.0, 1.0 - (first ** 2).sum(axis=1)))]).astype(np.float32)


def linked_points(a: np.ndarray, b: np.ndarray, least: float):
    """Positions in ``a`` and ``b`` of all pairs at this cosine, in portions."""
    short_a, short_b = heads(a), heads(b).T
    for at in range(0, len(a) if len(b) else 0, 512):
        bound = short_a[at:at + 512] @ short_b
        some = np.flatnonzero(bound.max(axis=1) >= least - _COARSE)
        open_ = bound[some] >= least - _COARSE
        if np.count_nonzero(open_) * 64 > bound.size:  # the first components tell little about these points
            x, y = np.nonzero(a[at:at + 512] @ b.T >= least)
        else:
            x, y = np.nonzero(open_)
            x = some[x]
            linked = np.einsum("ij,ij->i", a[at + x], b[y]) >= least
            x, y = x[linked], y[linked]
        yield at + x, y


def link_trees(a: CoverTree, b: CoverTree, least: float, same: bool) -> tuple[np.ndarray, np.ndarray, list[tuple[int, int]]]:
    """Links of each point of ``a`` with ``b`` and the reverse, and edges that connect all linked points.

    ``same``: both are one tree; then the second counts stay zero.
    """
    reach, edges = float(distance(least)), []
    counts_a = np.zeros(len(a.ids), np.int64)
    counts_b = counts_a if same else np.zeros(len(b.ids), np.int64)

    def visit(level: int, left: np.ndarray, right: np.ndarray, diagonal: bool) -> None:
        for at in range(0, len(left), 1024):
            part = left[at:at + 1024]
            cosine = a.points[part[:, 0].astype(int)] @ b.points[right[:, 0].astype(int)].T
            radii = part[:, 2][:, None] + right[:, 2]
            near = np.where(radii == 0, cosine >= least, cosine >= 1 - (radii + reach + _SLACK) ** 2 / 2)
            if diagonal:  # each pair of one tree once
                near = np.triu(near, 1 + at) if at == 0 else near & (np.arange(len(right)) > np.arange(at, at + len(part))[:, None])
            for i, j in np.argwhere(near):
                settle(level, part[i], right[j], cosine[i, j], radii[i, j])
        if diagonal:
            for node in left[left[:, 1] - left[:, 0] > 1]:
                start, end = int(node[0]), int(node[1])
                if level + 1 < LEVELS:
                    children = a.children(level, node)
                    visit(level + 1, children, children, True)
                else:  # the members of a smallest node are all linked
                    counts_a[start:end] += end - start - 1
                    edges.extend((int(a.ids[start]), int(i)) for i in a.ids[start + 1:end])

    def settle(level: int, x: np.ndarray, y: np.ndarray, cosine: float, radii: float) -> None:
        (i, i_end), (j, j_end) = x[:2].astype(int), y[:2].astype(int)
        if level + 1 < LEVELS and radii > 0:
            visit(level + 1, a.children(level, x), b.children(level, y), False)
        elif radii == 0 and i_end - i == j_end - j == 1 or distance(cosine) + radii <= reach - _SLACK:
            counts_a[i:i_end] += j_end - j
            counts_b[j:j_end] += i_end - i
            edges.append((int(a.ids[i]), int(b.ids[j])))
        else:
            linked = a.points[i:i_end] @ b.points[j:j_end].T >= least
            if linked.any():
                counts_a[i:i_end] += linked.sum(axis=1)
                counts_b[j:j_end] += linked.sum(axis=0)
                edges.append((int(a.ids[i]), int(b.ids[j])))

    alone_a, alone_b = a.alone(), b.alone()
    crowds_a, crowds_b = a.nodes[0][~alone_a], b.nodes[0][~alone_b]
    visit(0, a.nodes[0][alone_a], crowds_b, False)
    if same:  # top nodes of one member are never linked within their tree
        visit(0, crowds_a, crowds_a, True)
    else:
        visit(0, crowds_a, b.nodes[0], False)
        left, right = a.nodes[0][alone_a, 0].astype(int), b.nodes[0][alone_b, 0].astype(int)
        for x, y in linked_points(a.points[left], b.points[right], least):
            counts_a += np.bincount(left[x], minlength=len(counts_a))
            counts_b += np.bincount(right[y], minlength=len(counts_b))
            edges.extend(zip(a.ids[left[x]].tolist(), b.ids[right[y]].tolist()))
    return counts_a, np.zeros(0, np.int64) if same else counts_b, edges


def near_vectors(vectors: DataFrame, least: float = 0.9, block: int = 4_096, max_pivots: int = 512,
                 id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id``, ``n_links`` and ``component``, the least id reachable, for every row.

    Vectors are linked if their cosine in double precision is at least ``least``,
    which must be over 0.5. Those that are null, empty, zero or hold a null or
    non-finite component have no links. All others must have one length. Rows that share an id are linked
    like any others, and each of them has the sum of their links.
    """
    spark = vectors.sparkSession
    # Single precision is kept as it is, since it takes half the room; all cosines are in double precision.
    kind, dtype = ("float", np.float32) if vectors.schema[vector_col].dataType == ArrayType(FloatType()) else ("double", np.float64)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast(f"array<{kind}>").alias("vector"))
    n = rows.count()
    # The pivots are a bounded sample; they decide where a vector is compared, not with what.
    sample = rows.filter("vector is not null").orderBy(F.xxhash64("id"), "id").limit(min(max_pivots, n // block + 1)).collect()
    pivots = unit([row["vector"] for row in sample])[1]

    def deal(batches):
        for batch in batches:
            at, points = usable(batch.column("vector"))
            if not len(at):
                continue
            cosine = directions(points) @ pivots.T if len(pivots) else np.zeros((len(at), 1))
            cell = cosine.argmax(axis=1)
            yield pa.record_batch([batch.column("id").take(pa.array(at)), batch.column("vector").take(pa.array(at)),
                                   pa.array(cell.astype(np.int32)), pa.array(distance(cosine.max(axis=1)))], ["id", "point", "cell", "far"])

    dealt = stored(rows.mapInArrow(deal, f"id long, point array<{kind}>, cell int, far double").filter("id is not null"), "vectors")
    cells = {r["cell"]: r for r in dealt.groupBy("cell").agg(F.count("*").alias("n"), F.max("far").alias("radius")).collect()}
    # Per cell, those whose balls are near enough; at most max_pivots squared.
    reach = float(distance(least))
    near = {i: [j for j in cells if not len(pivots) or distance(pivots[i] @ pivots[j]) <= cells[i]["radius"] + cells[j]["radius"] + reach + _SLACK]
            for i in cells}
    sizes = spark.createDataFrame([(i, math.ceil(r["n"] / block)) for i, r in cells.items()], "cell int, blocks int")

    def plant(table: pa.Table) -> pa.Table:
        """One row per block: its cover tree."""
        points = table.column("point").combine_chunks().flatten().to_numpy().reshape(len(table), -1)
        tree = CoverTree.build(np.arange(len(table)), directions(points), reach)
        cell = table.column("cell")[0].as_py()
        values = {"cell": cell, "part": table.column("part")[0].as_py(), "near": near[cell], "ids": table.column("id").to_numpy()[tree.ids].tobytes(),
                  "points": points[tree.ids].tobytes(), "nodes": [level.tobytes() for level in tree.nodes]}
        return pa.Table.from_pylist([values], pa.schema([("cell", pa.int32()), ("part", pa.int32()), ("near", pa.list_(pa.int32())), ("ids", pa.binary()),
                                                         ("points", pa.binary()), ("nodes", pa.list_(pa.binary()))]))

    trees = stored(dealt.join(F.broadcast(sizes), "cell").withColumn("part", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
                   .groupBy("cell", "part").applyInArrow(plant, "cell int, part int, near array<int>, ids binary, points binary, nodes array<binary>"), "cover-trees")
    others = trees.select(*(F.col(c).alias(f"other_{c}") for c in ("cell", "part", "ids", "points", "nodes")))
    once = F.expr("cell < other_cell or cell = other_cell and part <= other_part")
    # Each task reads its two sets of trees anew. A shuffle would write every tree once for each tree that it meets.
    meetings = trees.join(others.hint("shuffle_replicate_nl"), F.array_contains("near", F.col("other_cell")) & once).drop("near")

    def read(batch: pa.RecordBatch, row: int, side: str) -> CoverTree:
        ids, points = (np.frombuffer(batch.column(side + c)[row].as_buffer(), t) for c, t in (("ids", np.int64), ("points", dtype)))
        return CoverTree(ids, directions(points.reshape(len(ids), -1)), [np.frombuffer(x).reshape(-1, 3) for x in batch.column(f"{side}nodes")[row].as_py()])

    def meet(batches):
        for batch in batches:
            keys = list(zip(*(batch.column(c).to_pylist() for c in ("cell", "part", "other_cell", "other_part"))))
            for row, key in enumerate(keys):
                if not row or key[:2] != keys[row - 1][:2]:
                    tree = read(batch, row, "")
                same = key[:2] == key[2:]
                other = tree if same else read(batch, row, "other_")
                counts_a, counts_b, edges = link_trees(tree, other, least, same)
                ids, counts = np.concatenate([tree.ids, other.ids[:len(counts_b)]]), np.concatenate([counts_a, counts_b])
                edges = np.array(edges, np.int64).reshape(-1, 2)
                some = counts > 0
                yield pa.record_batch([np.concatenate([ids[some], edges[:, 0]]), np.concatenate([ids[some], edges[:, 1]]),
                                       np.concatenate([counts[some], np.zeros(len(edges), np.int64)])], ["a", "b", "n"])

    links = stored(meetings.mapInArrow(meet, "a long, b long, n long"), "vector-links")
    counts = links.groupBy(F.col("a").alias("_id")).agg(F.sum("n").alias("n_links"))
    groups = connected_components(links.select("a", "b")).withColumnRenamed("id", "_of")
    return (rows.select("id").join(counts, F.col("id") == F.col("_id"), "left").join(groups, F.col("id") == F.col("_of"), "left")
            .select("id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "id").alias("component")))
