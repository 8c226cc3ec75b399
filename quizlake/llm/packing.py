"""Packing of tokenised documents into training sequences of one length.

Documents are dealt at random to groups of a bounded size. Each group is packed
on its own by first-fit decreasing; a tournament tree over the bins' free room
finds the first bin that fits in logarithmic time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizlake.llm.common import utf8
from quizlake.llm.vocabulary import encode


class RoomTree:
    """Tournament tree: each inner node holds the larger free room of its two children."""

    def __init__(self, n_bins: int, room: int):
        self.size = 1 << max(0, n_bins - 1).bit_length()
        self.best = [room] * (2 * self.size)

    def take(self, length: int) -> int:
        """Put ``length`` into the first bin with that much room and return the bin."""
        best, node = self.best, 1
        while node < self.size:
            node *= 2
            if best[node] < length:
                node += 1
        found = node - self.size
        best[node] -= length
        while node > 1:
            node //= 2
            best[node] = max(best[2 * node], best[2 * node + 1])
        return found


def first_fit_decreasing(lengths: list[int], room: int) -> list[list[int]]:
    """Indices of the lengths in each bin; every length is at most ``room``."""
    tree, bins = RoomTree(len(lengths), room), []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = tree.take(lengths[i])
        if found == len(bins):
            bins.append([])
        bins[found].append(i)
    return bins


def fill(lengths: list[int], room: int) -> list[list[tuple[int, int, int]]]:
    """Pack the lengths into sequences of ``(index, start, length)`` parts without padding.

    First-fit decreasing leaves little gaps. The emptiest bins are taken apart
    and cut to fill them. What then remains is less than one sequence; it is cut
    into sequences whose lengths are powers of two.
    """
    bins = [[(i, 0, lengths[i]) for i in found] for found in first_fit_decreasing(lengths, room)]
    bins.sort(key=lambda parts: -sum(n for _, _, n in parts))
    total = sum(lengths)
    full, spare = bins[:total // room], [part for parts in bins[total // room:] for part in parts]

    def top_up(parts: list[tuple[int, int, int]], size: int) -> None:
        gap = size - sum(n for _, _, n in parts)
        while gap:
            i, start, n = spare.pop()
            used = min(n, gap)
            parts.append((i, start, used))
            if used < n:
                spare.append((i, start + used, n - used))
            gap -= used

    for parts in full:
        top_up(parts, room)
    rest = total % room
    while rest:
        size = 1 << (rest.bit_length() - 1)
        full.append([])
        top_up(full[-1], size)
        rest -= size
    return full


def pack(docs: DataFrame, ranks_path: str, end_id: int = 1, length: int = 2048, group_bytes: int = 4 << 20,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise each text, end it with ``end_id`` and pack all ids into sequences.

    One row per piece: ``doc_id``, ``start`` (ids of its document before it),
    ``length``, ``ids`` (binary, little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` within the sequence. Every id is in exactly
    one piece. A sequence holds ``length`` ids, but for the last ones of a group,
    whose lengths are powers of two. Null and empty texts have the end id only;
    rows that share an id are packed on their own; an empty table gives no rows.
    A long document is cut into pieces of at most ``length``, which are dealt to
    groups one by one. There are as many groups as the texts have ``group_bytes``,
    so no group grows with a document or with the table.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    # Each row weighs something, however short its text is.
    volume = docs.agg(F.sum(F.length(utf8(text_col)) + F.lit(256).cast("long"))).first()[0]
    groups = max(1, (volume or 0) // group_bytes)

    def tokenise(batches):
        for batch in batches:
            for at in range(0, len(batch), 1024):
                part, ids, rows = batch.slice(at, 1024), [], []
                for row, text in enumerate(part.column(1).to_pylist()):
                    found = np.append(encode(ranks_path, text), np.uint32(end_id)).astype("<u4")
                    ids += [found[start:start + length].tobytes() for start in range(0, len(found), length)]
                    rows += [(row, start, len(found)) for start in range(0, len(found), length)]
                row, start, total = np.array(rows, np.int64).reshape(-1, 3).T
                yield pa.record_batch([part.column(0).take(pa.array(row)), pa.array(start), pa.array(ids, pa.binary()), pa.array(total)],
                                      ["doc_id", "start", "ids", "doc_tokens"])

    def pack_group(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("start", "ascending"), ("doc_tokens", "ascending")])
        lengths = pc.binary_length(table.column("ids")).to_numpy() // 4
        parts = [(i, skip, n, number) for number, sequence in enumerate(fill(lengths.tolist(), length)) for i, skip, n in sequence]
        i, skip, n, number = np.array(parts, np.int64).reshape(-1, 4).T
        ends = np.cumsum(n)
        first = np.concatenate([[True], number[1:] != number[:-1]])
        offset = ends - n - np.repeat((ends - n)[first], np.diff(np.append(np.flatnonzero(first), len(n))))
        # The ids are copied from one buffer to another, without an object for each piece.
        ids = np.frombuffer(b"".join(x.as_buffer() for x in table.column("ids")), "<u4")
        source = np.repeat((np.cumsum(lengths) - lengths)[i] + skip - (ends - n), n) + np.arange(len(ids))
        cut = pa.Array.from_buffers(pa.binary(), len(n), [None, pa.py_buffer(np.append(0, 4 * ends).astype("<i4")), pa.py_buffer(ids[source])])
        taken = table.select(["doc_id", "start", "doc_tokens", "part"]).take(pa.array(i))
        start, group = taken.column("start").to_numpy() + skip, taken.column("part").to_numpy()
        return pa.table([taken.column("doc_id"), pa.array(start), pa.array(n), cut, taken.column("doc_tokens"), pa.array((group << 32) + number), pa.array(offset)],
                        ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    pieces = (docs.select(F.col(id_col).alias("doc_id"), utf8(text_col).alias("text"))
              .mapInArrow(tokenise, f"doc_id {id_type}, start long, ids binary, doc_tokens long")
              .withColumn("part", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)).cast("long")))
    return pieces.groupBy("part").applyInArrow(
        pack_group, f"doc_id {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
