"""Removal of long byte strings that occur more than once in a corpus.

Every window of the given length belongs to its anchor: the short string in it
with the least hash. Equal windows have equal anchors, so windows meet at the
task of their anchor and the corpus is never sorted as a whole. Windows of an
anchor that very many texts hold are dealt anew by longer anchors. There, each
shard of windows has a Burrows-Wheeler transform over blocks of bytes. The
transforms are merged by refining how their rows interleave, one symbol of
context at a time, without sorting the windows again. Rows that still agree after
the last symbol have the whole window as common prefix: a repeated interval.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quizlake.llm.common import fresh, stored, utf8

ANCHOR = 32
#: Bytes of one symbol of the transforms.
SYMBOL = 40
#: Bytes of windows that are merged at once, unless one anchor has more.
_TOGETHER = 1 << 19
#: Runs of one anchor that are merged at once; if it has more, they are dealt by longer anchors.
_CROWD = 4_096
#: A longer text is searched in parts that overlap by a window.
_PART = 1 << 23
_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(3).integers(0, 1 << 63, 256, np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ x >> np.uint64(33)


@functools.lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    def run(base: int) -> np.ndarray:
        factors = np.full(1 << bits, base, np.uint64)
        factors[0] = 1
        return np.multiply.accumulate(factors)

    return run(_BASE), run(pow(_BASE, -1, 1 << 64))


class Hashes:
    """Hashes of any substring of ``data`` from one pass over it."""

    def __init__(self, data: np.ndarray):
        powers, self.inverse = _powers(max(17, (len(data) + 1).bit_length()))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[data] * powers[:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mix((self.sums[end] - self.sums[start]) * self.inverse[start])

    def all(self, length: int) -> np.ndarray:
        """Of every substring of one length."""
        return _mix((self.sums[length:] - self.sums[:-length]) * self.inverse[:len(self.sums) - length])


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbouring values."""
    n = len(values) - width + 1
    blocks = np.full((-(-len(values) // width), width), np.iinfo(np.uint64).max, np.uint64)
    blocks.reshape(-1)[:len(values)] = values
    ahead = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(back[:n], ahead[width - 1:width - 1 + n])


def anchored_runs(text: bytes, window: int, length: int = ANCHOR) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with one anchor of ``length``: ``anchor``, ``content`` (hashes), ``start`` and ``stop`` of the window starts."""
    found = []
    for at in range(0, max(1, len(text) - window + 1), _PART):
        data = np.frombuffer(text, np.uint8)[at:at + _PART + window - 1]
        if len(data) < window:
            continue
        hashes = Hashes(data)
        grams = hashes.all(length)
        place = np.uint64((1 << 24) - 1)
        least = sliding_least(grams & ~place | np.arange(len(grams), dtype=np.uint64), window - length + 1) & place
        start = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
        stop = np.append(start[1:], len(least))
        found.append((grams[least[start].astype(np.int64)].view(np.int64),
                      (hashes.of(start, stop + window - 1) ^ (stop - start).astype(np.uint64)).view(np.int64), start + at, stop + at))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.int64),) * 4


def transform(symbols: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """The shard's transform: the symbols before each context, per length of context, and the final order of its rows."""
    order, columns = np.arange(len(symbols)), []
    for column in symbols.T[::-1]:
        before = column[order]
        columns.append(before)
        order = order[np.argsort(before, kind="stable")]
    return columns, order


def merge(transforms: list[tuple[list[np.ndarray], np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Interleave the transforms: the shard of each merged row, and where its context differs from the row before."""
    shard = np.repeat(np.arange(len(transforms)), [len(order) for _, order in transforms])
    new = np.zeros(len(shard), bool)
    new[:1] = True
    for depth in range(len(transforms[0][0])):
        before = np.empty(len(shard), np.uint64)
        for i, (columns, _) in enumerate(transforms):
            before[shard == i] = columns[depth]  # each shard's rows keep their order
        step = np.argsort(before, kind="stable")
        before, block = before[step], np.cumsum(new)[step]
        new = np.ones(len(shard), bool)
        new[1:] = (before[1:] != before[:-1]) | (block[1:] != block[:-1])
        shard = shard[step]
    return shard, new


def repeated_windows(texts: list[bytes], weights: np.ndarray, window: int, shards: int = 4) -> list[np.ndarray]:
    """For each text, which of its windows occur more than once in all texts; a text of weight 2 stands for copies."""
    sizes = np.array([len(t) - window + 1 for t in texts])
    hashes = Hashes(np.frombuffer(b"".join(texts), np.uint8))
    ends = np.cumsum(sizes)
    row = np.repeat(np.arange(len(texts)), sizes)
    start = np.arange(ends[-1]) + row * (window - 1)
    at = [*range(0, window - SYMBOL, SYMBOL), window - SYMBOL]
    symbols = np.stack([hashes.of(start + i, start + i + SYMBOL) for i in at], axis=1)
    parts = np.array_split(np.arange(len(start)), shards)
    transforms = [transform(symbols[part]) for part in parts]
    shard, new = merge(transforms)
    merged = np.empty(len(start), np.int64)
    for i, (_, order) in enumerate(transforms):
        merged[shard == i] = parts[i][order]
    interval = np.cumsum(new) - 1
    total = np.bincount(interval, weights[row[merged]])
    repeated = np.empty(len(start), bool)
    repeated[merged] = total[interval] > 1
    return np.split(repeated, ends[:-1])


def groups(batches, column: str):
    """Tables that hold all rows of their keys, from batches sorted by the key."""
    waiting = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch.column(column).to_numpy()
        last = int(np.searchsorted(keys, keys[-1]))
        if last:
            yield pa.Table.from_batches([*waiting, batch.slice(0, last)])
            waiting = []
        elif waiting and waiting[0].column(column)[0].as_py() != keys[0]:
            yield pa.Table.from_batches(waiting)
            waiting = []
        waiting.append(batch.slice(last))
    if waiting:
        yield pa.Table.from_batches(waiting)


def _sift(batches, crowd: int):
    """Drop runs without a partner and settle those with a copy.

    ``weight``: 0 repeated as a whole, 1 open, 2 open for others to match.
    ``crowded``: the anchor has more than ``crowd`` open runs.
    """
    for table in groups(batches, "anchor"):
        anchor, content, weight = (table.column(c).to_numpy() for c in ("anchor", "content", "weight"))
        new_anchor = np.concatenate([[True], anchor[1:] != anchor[:-1]])
        new_content = new_anchor | np.concatenate([[True], content[1:] != content[:-1]])
        a, c = np.cumsum(new_anchor) - 1, np.cumsum(new_content) - 1
        copies, contents = np.bincount(c, weight)[c], np.bincount(a[new_content])[a]
        settled = np.flatnonzero((copies > 1) & (weight == 1))
        witness = np.flatnonzero((copies > 1) & new_content & (contents > 1))
        open_ = np.flatnonzero((copies == 1) & (contents > 1))
        rows = np.concatenate([settled, witness, open_])
        weight = np.repeat(np.array([0, 2, 1], np.int32), [len(settled), len(witness), len(open_)])
        crowded = (weight > 0) & (contents[rows] > crowd)
        yield from (table.select(["anchor", "doc", "at", "start", "stop"]).take(pa.array(rows)).append_column("weight", pa.array(weight))
                    .append_column("crowded", pa.array(crowded)).combine_chunks().to_batches())


def repeated_ranges(texts: DataFrame, window: int, crowd: int = _CROWD) -> DataFrame:
    """``doc``, ``start`` and ``stop`` of the starts of windows that occur elsewhere too; ``texts`` has ``doc`` and ``text``."""
    parts = texts.select("doc", F.lit(0).cast("long").alias("at"), F.lit(1).alias("weight"), "text")
    # An anchor as long as the window leaves only equal windows together, so the last step has no crowds.
    return _ranges(parts, window, [ANCHOR, window - 20, window], crowd)


def _ranges(texts: DataFrame, window: int, lengths: list[int], crowd: int) -> DataFrame:
    """Ranges of repeated windows in parts of documents that begin ``at`` a byte; a part of weight 2 is only there for others to match."""
    def run(batches):
        for batch in batches:
            parts = [anchored_runs(text, window, lengths[0]) for text in batch.column("text").to_pylist()]
            row = np.repeat(np.arange(len(parts)), [len(p[0]) for p in parts])
            runs = [np.concatenate([np.empty(0, np.int64), *x]) for x in zip(*parts)] or [np.empty(0, np.int64)] * 4
            yield pa.record_batch([*(batch.column(c).take(pa.array(row)) for c in ("doc", "at", "weight")), *map(pa.array, runs)],
                                  ["doc", "at", "weight", "anchor", "content", "start", "stop"])

    runs = texts.mapInArrow(run, "doc long, at long, weight int, anchor long, content long, start long, stop long")
    sifted = stored(runs.repartition("anchor").sortWithinPartitions("anchor", "content", "doc", "at", "start")
                    .mapInArrow(lambda batches: _sift(batches, crowd), "anchor long, doc long, at long, start long, stop long, weight int, crowded boolean"),
                    "anchored-runs")
    settled = sifted.filter("weight = 0").select("doc", (F.col("at") + F.col("start")).alias("start"), (F.col("at") + F.col("stop")).alias("stop"))
    if len(lengths) == 1:
        return settled

    def compare(batches):
        for table in groups(batches, "anchor"):
            anchor = table.column("anchor").to_numpy()
            ends = np.append(np.flatnonzero(anchor[1:] != anchor[:-1]) + 1, len(anchor))
            size, at = np.cumsum(pc.binary_length(table.column("part")).to_numpy())[ends - 1], 0
            while at < len(ends):  # at least one anchor, and more while they are small
                first, before = (ends[at - 1], size[at - 1]) if at else (0, 0)
                at = max(at + 1, int(np.searchsorted(size, before + _TOGETHER, "right")))
                yield from ranges(table.slice(first, ends[at - 1] - first))

    def ranges(table: pa.Table):
        doc, start, weight = (table.column(c).to_numpy() for c in ("doc", "start", "weight"))
        found = []
        for i, repeated in enumerate(repeated_windows(table.column("part").to_pylist(), weight, window)):
            if weight[i] == 1 and repeated.any():
                edges = np.flatnonzero(np.diff(np.concatenate([[False], repeated, [False]]).astype(np.int8)))
                found += [(doc[i], start[i] + a, start[i] + b) for a, b in edges.reshape(-1, 2)]
        found = np.array(found, np.int64).reshape(-1, 3)
        yield pa.record_batch([pa.array(x) for x in found.T], ["doc", "start", "stop"])

    open_ = sifted.filter("weight > 0").select("anchor", F.col("doc").alias("_doc"), F.col("at").alias("_at"), "start", "stop", F.col("weight").alias("_weight"), "crowded")
    # Repeated rows share their key; one of them is enough to read a run from.
    parts = (open_.join(texts.dropDuplicates(["doc", "at"]), (F.col("_doc") == F.col("doc")) & (F.col("_at") == F.col("at")))
             .select("anchor", "doc", (F.col("at") + F.col("start")).alias("start"), F.col("_weight").alias("weight"), "crowded",
                     F.expr(f"substring(text, int(start + 1), int(stop - start + {window - 1}))").alias("part")))
    found = settled
    if not sifted.filter("crowded").isEmpty():
        parts = stored(parts, "open-runs")
        crowded = parts.filter("crowded").select("doc", F.col("start").alias("at"), "weight", F.col("part").alias("text"))
        found = found.unionByName(_ranges(crowded, window, lengths[1:], crowd))
    return found.unionByName(parts.filter("not crowded").drop("crowded").repartition("anchor").sortWithinPartitions("anchor")
                             .mapInArrow(compare, "doc long, start long, stop long"))


def text_key(id_col: str, text_col: str) -> Column:
    """One key for rows that agree in id and text; their windows are copies of each other anyway."""
    return F.xxhash64(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")))


def drop_repeats(docs: DataFrame, window: int = 200, id_col: str = "doc_id", text_col: str = "text", result: str = "repeats") -> DataFrame:
    """Remove every byte that is covered by a ``window``-byte string which also starts elsewhere.

    Texts are UTF-8 bytes; strings do not cross documents, may overlap, and are
    judged on the input. All rows and columns stay; the struct ``result`` has the
    ``kept`` bytes, ``n_bytes``, ``n_removed`` and ``n_spans`` (maximal removed
    runs). A null text counts as empty and has nothing to remove. Repeated rows
    are copies of each other, so all of them lose what they share. A column named
    like ``result`` is replaced.
    """
    key, of, spans = fresh(docs, "_key"), fresh(docs, "_of"), fresh(docs, "_spans")
    texts = docs.select(text_key(id_col, text_col).alias("doc"), utf8(text_col).alias("text")).filter(F.length("text") >= window)
    spanned = repeated_ranges(texts, window).groupBy(F.col("doc").alias(of)).agg(F.collect_list(F.struct("start", "stop")).alias(spans))

    @F.arrow_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for text, found in zip(texts.to_pylist(), spans.to_pylist()):
            if not found:
                rows.append((text, len(text), 0, 0))
                continue
            change = np.zeros(len(text) + 1, np.int64)
            np.add.at(change, [x["start"] for x in found], 1)
            np.add.at(change, [x["stop"] + window - 1 for x in found], -1)
            gone = np.cumsum(change)[:-1] > 0
            rows.append((np.frombuffer(text, np.uint8)[~gone].tobytes(), len(text), int(gone.sum()), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())))
        columns = list(zip(*rows)) or [()] * 4
        return pa.StructArray.from_arrays([pa.array(columns[0], pa.binary()), *(pa.array(c, pa.int64()) for c in columns[1:])],
                                          ["kept", "n_bytes", "n_removed", "n_spans"])

    return (docs.withColumn(key, text_key(id_col, text_col)).join(spanned, F.col(key) == F.col(of), "left")
            .withColumn(result, cut(utf8(text_col), F.col(spans))).drop(key, of, spans))
