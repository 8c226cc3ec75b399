"""Alignment of the tokens that two tokenizers make of the same texts.

A text's tokens under both are merged by the bytes at which they end. The merge
path is cut into pieces of equal work: a binary search along each diagonal finds
how many ends of either side lie before the cut, so that the pieces do not depend
on each other, however long a text is. A piece finds the bytes at which tokens of
both sides end; adding up how many the pieces found stitches the groups that
cross their borders.

Documents are handled in blocks of a bounded size. Each block keeps its own
dictionary of linked id pairs, so a pair that every document holds is one row a
block when the pairs are counted over the corpus.
"""

from __future__ import annotations

import functools
import hashlib
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quizlake.llm.common import stored, utf8
from quizlake.llm.vocabulary import encoding, token_bytes

#: Bytes of text in a block, unless one text has more.
BLOCK = 3 << 20
#: Ends merged in one piece, and links listed at once.
PIECE, LINKS = 1 << 18, 1 << 20
#: Bits of an id in a key of document, first id and second id.
_BITS = 20
#: From a space after other text to the next such space. No token of either kind crosses these borders.
_UNIT = re.compile(r" ([^ ]*(?:(?<=\s) +[^ ]*)*)")
_WIDE = re.compile(r"\s ")


@functools.cache
def pieces_model(path: str) -> tuple[sentencepiece.SentencePieceProcessor, np.ndarray]:
    """The model and the bytes of each of its ids."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return model, [bytes([int(name[3:5], 16)]) if model.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)]


def flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All values in a row, and where each list starts."""
    starts = np.concatenate([[0], np.cumsum(np.fromiter(map(len, lists), np.int64, len(lists)))])
    return np.fromiter(chain.from_iterable(lists), np.int64, starts[-1]), starts


def slices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``start``, ``start + 1``, ... of each slice, one slice after the other."""
    before = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) + np.repeat(starts - before, lengths)


def words(text: str) -> list[str]:
    """A space and the text, cut before each space that follows other text; the words come without that space."""
    return _UNIT.findall(f" {text}") if _WIDE.search(f" {text}") else text.split(" ")


def tokenise(texts: list[str], ranks_path: str, model_path: str) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For both tokenizers: ids of all texts, the byte after each token, and the number of tokens of each text.

    A text whose tokens do not give a space and the text again has none. Equal
    words are tokenised once.
    """
    seen: dict[str, int] = {}
    units, unit_starts = flat([[seen.setdefault(word, len(seen)) for word in words(text)] if text else [] for text in texts])
    model, names = pieces_model(model_path)
    spaced = [f" {word}" for word in seen]
    own = list(map(encoding(ranks_path).encode_ordinary, spaced)), model.encode(list(seen), num_threads=1)
    if "" in seen:  # the model gives nothing for an empty word, not even its space
        own[1][seen[""]] = [model.piece_to_id("▁")]
    # Byte-level tokens always give their text again; the model may alter or lose characters.
    known = np.fromiter((b"".join(map(names.__getitem__, x)) == word.encode() for x, word in zip(own[1], spaced)), bool, len(seen))
    text_of = np.repeat(np.arange(len(texts)), np.diff(unit_starts))
    whole = np.bincount(text_of, ~known[units], len(texts)) == 0
    units, text_of = units[whole[text_of]], text_of[whole[text_of]]
    result = []
    for ids, table in zip(own, (token_bytes(ranks_path), names)):
        values, starts = flat(ids)
        lengths = np.diff(starts)[units]
        tokens = values[slices(starts[units], lengths)]
        size = np.fromiter(map(len, table), np.int64, len(table))
        result.append((tokens, np.cumsum(size[tokens]), np.bincount(text_of, lengths, len(texts)).astype(np.int64)))
    return result


def merge_path(a: np.ndarray, b: np.ndarray, work: int) -> tuple[np.ndarray, np.ndarray]:
    """How many of ``a`` and of ``b``, both ascending, come before each cut of their merge into pieces of ``work`` values.

    Equal values stay in one piece.
    """
    diagonal = np.arange(0, len(a) + len(b), work)
    low, high = np.maximum(diagonal - len(b), 0), np.minimum(diagonal, len(a))
    while (low < high).any():
        middle = (low + high) // 2
        open_ = low < high
        more = open_ & (a[np.minimum(middle, len(a) - 1)] <= b[np.maximum(diagonal - middle - 1, 0)])
        low, high = np.where(more, middle + 1, low), np.where(open_ & ~more, middle, high)
    other = diagonal - low
    split = (low > 0) & (other < len(b)) & (a[low - 1] == b[np.minimum(other, len(b) - 1)])
    return np.append(low, len(a)), np.append(other + split, len(b))


def group_numbers(a: np.ndarray, b: np.ndarray, work: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """The group of each token, given the ascending ends of both sides; a group closes where both have an end."""
    if not len(a):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    i, j = merge_path(a, b, work)
    parts_a, parts_b, closed = [], [], 0
    for piece in range(len(i) - 1):
        own, other = a[i[piece]:i[piece + 1]], b[j[piece]:j[piece + 1]]
        both = np.intersect1d(own, other, assume_unique=True)
        parts_a.append(np.searchsorted(both, own) + closed)
        parts_b.append(np.searchsorted(both, other) + closed)
        closed += len(both)
    return np.concatenate(parts_a), np.concatenate(parts_b)


def tally(keys: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of their weights (1 by default)."""
    if weights is None:
        return np.unique(keys, return_counts=True)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)
    return keys[starts], np.add.reduceat(weights[order], starts) if len(keys) else weights


def links(text_of: np.ndarray, a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of text, first and second id of all linked tokens, each once, and how often it occurs."""
    sizes = np.bincount(group_b)
    first, partners = (np.cumsum(sizes) - sizes)[group_a], sizes[group_a]
    ends, found, at = np.cumsum(partners), [], 0
    left = text_of << 2 * _BITS | a << _BITS
    while at < len(a):
        end = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + LINKS, "right")))
        found.append(tally(np.repeat(left[at:end], partners[at:end]) | b[slices(first[at:end], partners[at:end])]))
        at = end
    if len(found) == 1:
        return found[0]
    return tally(*(np.concatenate([np.empty(0, np.int64), *x]) for x in zip(*found))) if found else (np.empty(0, np.int64),) * 2


@functools.cache
def _names(size: int, inner: str, last: str) -> list[bytes]:
    return [f"{i}{inner}".encode() for i in range(size)] + [f"{i}{last}".encode() for i in range(size)]


def digests(a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray, ends: np.ndarray, size: int) -> list[str]:
    """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3``.

    ``ends`` counts the tokens of both sides up to each text's end; all ids are below ``size``.
    """
    names = _names(size, ",", "|") + _names(size, ",", ";")
    last_a, last_b = np.append(group_a[1:] != group_a[:-1], True)[:len(a)], np.append(group_b[1:] != group_b[:-1], True)[:len(b)]
    codes = np.empty(len(a) + len(b), np.int64)
    codes[np.arange(len(a)) + np.searchsorted(group_b, group_a)] = a + size * last_a
    codes[np.arange(len(b)) + np.searchsorted(group_a, group_b, "right")] = b + size * (last_b + 2)
    found, start = [], 0
    for end in ends.tolist():
        found.append(hashlib.sha256(b"".join(map(names.__getitem__, codes[start:end].tolist()))[:-1]).hexdigest() if end > start else "")
        start = end
    return found


def _pack(values: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(values.astype("<u4").tobytes())


def _unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data), "<u4").astype(np.int64)


def align_block(texts: list[str], ranks_path: str, model_path: str) -> dict:
    """Everything about a block of texts that does not depend on other blocks.

    Lists with a value per text (``n_a``, ``n_b``, ``n_groups``, ``n_links``,
    ``groups_sha256``, ``n_pairs``); ``keys``, the distinct linked id pairs, with
    the texts that hold each in ``held``; and, packed, the pairs of each text with
    how often it links them.
    """
    (a, end_a, n_a), (b, end_b, n_b) = tokenise(texts, ranks_path, model_path)
    group_a, group_b = group_numbers(end_a, end_b)
    size = max(len(token_bytes(ranks_path)), len(pieces_model(model_path)[1]))
    text_of = np.repeat(np.arange(len(texts)), n_a)
    last = np.cumsum(n_a)
    closed = np.where(last > 0, group_a[last - 1] + 1, 0) if len(a) else last
    keys, times = links(text_of, a, b, group_a, group_b)
    pairs, place = np.unique(keys & (1 << 2 * _BITS) - 1, return_inverse=True)
    holder = keys >> 2 * _BITS
    return {"n_a": n_a, "n_b": n_b, "n_groups": np.diff(closed, prepend=0), "n_links": np.bincount(holder, times, len(texts)).astype(np.int64),
            "groups_sha256": digests(a, b, group_a, group_b, last + np.cumsum(n_b), size), "n_pairs": np.bincount(holder, minlength=len(texts)),
            "keys": pairs, "held": np.bincount(place, minlength=len(pairs)), "places": _pack(place), "times": _pack(times)}


_PER_TEXT = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_pairs"]


def align(docs: DataFrame, ranks_path: str, model_path: str, block: int = BLOCK, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align the tokens of two tokenizers in every text and rate the links by how common they are.

    The first tokenizer (A) is a byte-level rank file and reads a space and the
    text, the second (B) a sentence-piece model that adds this space itself. Bytes
    at which tokens of both end cut the tokens into groups; all A and B tokens of
    a group are linked. A pair of ids counts in how many texts it is linked.

    One row per document: the id, ``n_a`` and ``n_b`` tokens, ``n_groups``,
    ``n_links``, ``n_best`` (links whose count is the highest of their A id),
    ``count_sum`` (over links) and ``groups_sha256``. Null and empty texts, and
    those whose tokens do not give the text again, have no tokens: zeros and an
    empty digest. Repeated rows are documents of their own; an empty table gives
    no rows; other columns are left out.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches):
        for batch in batches:
            texts = [text.decode("utf-8", "replace") for text in batch.column("text").to_pylist()]
            ends, at = np.cumsum([len(text) for text in texts]), 0
            while at < len(texts):
                end = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + block, "right")))
                found = align_block(texts[at:end], ranks_path, model_path)
                row = {name: [value] for name, value in found.items()}
                yield pa.record_batch([pa.array([batch.column("id")[at:end].to_pylist()], pa.list_(batch.schema.field("id").type)),
                                       *(pa.array(row[f.name], f.type) for f in kept)], ["id", *(f.name for f in kept)])
                at = end

    longs = pa.list_(pa.int64())
    kept = [*(pa.field(x, pa.list_(pa.string()) if x == "groups_sha256" else longs) for x in [*_PER_TEXT, "keys", "held"]),
            pa.field("places", pa.binary()), pa.field("times", pa.binary())]
    kinds = ", ".join(f"{f.name} {'binary' if f.type == pa.binary() else 'array<string>' if f.name == 'groups_sha256' else 'array<long>'}" for f in kept)
    blocks = stored(docs.select(F.col(id_col).alias("id"), utf8(text_col).alias("text")).mapInArrow(run, f"id array<{id_type}>, {kinds}")
                    .withColumn("block", F.monotonically_increasing_id()), "token-blocks")  # written, so that the numbers stay

    pairs = blocks.select("block", F.explode(F.arrays_zip("keys", "held")).alias("pair")).select("block", "pair.*")
    counts = pairs.groupBy("keys").agg(F.sum("held").alias("count"))
    # A window holds the partners of one A id: no more than B has ids.
    of_a = Window.partitionBy(F.shiftright("keys", _BITS))
    counts = counts.select(F.col("keys").alias("key"), "count", (F.col("count") == F.max("count").over(of_a)).alias("best"))
    rated = pairs.select("block", "keys").join(counts, F.col("keys") == F.col("key")).select(F.col("block").alias("of"), "key", "count", "best")

    def rate(block: pa.Table, rated: pa.Table) -> pa.Table:
        row = block.to_pylist()[0]
        order = np.argsort(rated.column("key").to_numpy())
        count, best = (rated.column(c).to_numpy()[order].astype(np.int64) for c in ("count", "best"))
        place, times, holder = _unpack(row["places"]), _unpack(row["times"]), np.repeat(np.arange(len(row["id"])), row["n_pairs"])
        sums = [np.zeros(len(row["id"]), np.int64) for _ in range(2)]
        for total, value in zip(sums, (best, count)):
            np.add.at(total, holder, times * value[place])
        columns = [pa.array(row["id"], block.schema.field("id").type.value_type), *(pa.array(row[c], pa.int64()) for c in _PER_TEXT[:4]),
                   *map(pa.array, sums), pa.array(row["groups_sha256"], pa.string())]
        return pa.table(columns, [id_col, *_PER_TEXT[:4], "n_best", "count_sum", "groups_sha256"])

    return (blocks.select("block", "id", *_PER_TEXT, "places", "times").groupBy("block").cogroup(rated.groupBy("of"))
            .applyInArrow(rate, f"{id_col} {id_type}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"))
