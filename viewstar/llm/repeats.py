"""Removing passages that stand in the texts before, found by sorting suffixes.

Texts are bytes.  A byte goes if it lies in a string of ``length`` bytes that also starts
earlier: in a text with a smaller id, or further up in the same text.

Only strings that may be equal are brought together.  In every string of ``length`` bytes the
part of ``ANCHOR`` bytes with the smallest hash is its anchor, the first one of several.
Equal strings have equal anchors.  Neighbouring strings mostly share theirs and form a
stretch, some forty bytes long, that is known by two numbers: the hash of its anchor and one
of all it covers.  Spark brings stretches with equal anchors together.  Of equal stretches,
all but the first are repeats.  Different stretches with one anchor are parts of texts that
agree only for a while; their bytes are sent to tasks that sort the suffixes in them.

Suffixes are sorted deep-shallow: a multikey quicksort, eight bytes a key, orders them to a
shallow depth.  Groups that agree so far mostly agree for long, so they go on as blind tries,
which skip what a whole group has in common and branch at the first difference.  Suffixes that
agree for ``length`` bytes are equal strings, of which the first stays.

Texts are written once, in parts, and what is found is stored by part.  So texts are never
shuffled, and a task that reads a part opens that part's findings only.

Null and empty texts have no bytes.  Rows without an id come last; rows with equal ids follow
each other in the order in which they were read.  Stretches are compared by a 64-bit hash beside
the anchor's.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewstar.llm.arrays import pack, read_array, unpack, write_array
from viewstar.llm.columns import in_slices, saved, text_bytes
from viewstar.session import fresh_dir

ANCHOR = 32
SHALLOW = 32
SLICE = 1 << 18
STRETCHES_AT_ONCE = 1 << 18
SHARD_BYTES, SUFFIX_BYTES = 8 << 20, 2 << 20
KEY_BITS = 48
ROW_BITS = 33
_MIX = [np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]
_STEP = 0xBF58476D1CE4E5B9
_PLACE = np.uint64((1 << 21) - 1)


def words_at(data: bytes, order: str = "<") -> np.ndarray:
    """The eight bytes that begin at every byte of ``data``, as a number."""
    return np.ndarray(len(data), f"{order}u8", data + bytes(8), strides=(1,)).astype(np.uint64)


def powers(base: int, n: int) -> np.ndarray:
    found = np.full(n, base, np.uint64)
    found[0] = 1
    return np.cumprod(found)


class Stretches:
    """Finds the stretches of texts, a bounded slice at a time."""

    def __init__(self, length: int):
        self.length = length
        self.up, self.down = (powers(b, SLICE + length + 1) for b in (_STEP, pow(_STEP, -1, 1 << 64)))

    def of(self, text: bytes) -> list[np.ndarray]:
        """(key, hash, first, last) of a text's stretches; first and last are where strings begin."""
        found = [self._slice(text[at:at + SLICE + self.length - 1], at) for at in range(0, len(text) - self.length + 1, SLICE)]
        return [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.uint64)] * 4

    def _slice(self, data: bytes, at: int) -> tuple[np.ndarray, ...]:
        mixed = words_at(data) * _MIX[0]
        mixed ^= mixed >> np.uint64(32)
        mixed *= _MIX[1]
        n = len(data) - ANCHOR + 1
        grams = mixed[:n].copy()
        for k in range(8, ANCHOR, 8):
            grams = (grams ^ grams >> np.uint64(31)) * _MIX[2] + mixed[k:k + n]
        grams = (grams ^ grams >> np.uint64(29)) * _MIX[3]
        grams ^= grams >> np.uint64(32)
        least = grams & ~_PLACE | np.arange(n, dtype=np.uint64)
        width, wanted = 1, self.length - ANCHOR + 1
        while width < wanted:
            step = min(width, wanted - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        first = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
        last = np.r_[first[1:], len(least)] - 1
        sums = np.r_[np.uint64(0), np.cumsum(mixed * self.up[:len(mixed)])]
        whole = (sums[last + self.length - 7] - sums[first]) * self.down[first]
        whole = (whole ^ whole >> np.uint64(32)) * _MIX[0] + (last - first).astype(np.uint64)
        # Anchors have small hashes; mixed again, their keys spread evenly over the shards.
        key = grams[least[first] & _PLACE] * _MIX[0] >> np.uint64(64 - KEY_BITS)
        return key, whole, (first + at).astype(np.uint64), (last + at).astype(np.uint64)


def sorted_suffixes(data: bytes, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of the suffixes that begin at ``starts`` by their first ``length`` bytes, and
    the number of the group of equal ones for each place in it."""
    words = words_at(data, ">")
    depths = [*range(0, length - 7, 8), *([length - 8] if length % 8 else [])]
    order, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)

    def split(places: np.ndarray, keys: np.ndarray) -> None:
        """Sort suffixes within their groups by keys, and split the groups."""
        by_key = np.lexsort((keys, group[places]))
        order[places], keys = order[places][by_key], keys[by_key]
        new = np.r_[True, keys[1:] != keys[:-1]] & np.r_[True, group[places][1:] == group[places][:-1]]
        first = np.r_[True, group[places][1:] != group[places][:-1]]
        head = np.maximum.accumulate(np.where(new | first, np.arange(len(places)), 0))
        group[places] = places[head]

    def open_places() -> np.ndarray:
        same = group[1:] == group[:-1]
        return np.flatnonzero(np.r_[same, False] | np.r_[False, same])

    places = open_places()
    for depth in depths[:SHALLOW // 8]:
        split(places, words[starts[order[places]] + depth])
        places = open_places()
    level = np.full(len(starts), SHALLOW // 8)
    while len(places):
        # Where each group first differs from its first suffix.
        head, branch = group[places], np.full(len(starts), len(depths))
        for k in range(len(depths) - 1, SHALLOW // 8 - 1, -1):
            own = words[starts[order[places]] + depths[k]]
            differs = own != words[starts[order[head]] + depths[k]]
            branch[head[differs]] = k
        at = branch[head]
        places, at = places[at < len(depths)], at[at < len(depths)]
        if len(places):
            split(places, words[starts[order[places]] + np.array(depths)[at]])
            level[places] = at + 1
            same = group[places][1:] == group[places][:-1]
            places = places[np.r_[same, False] | np.r_[False, same]]
    return order, group


def spans(first: np.ndarray, end: np.ndarray) -> list[tuple[int, int]]:
    """The union of intervals given in order of their starts."""
    if not len(first):
        return []
    reach = np.maximum.accumulate(end)
    cuts = np.flatnonzero(np.r_[True, first[1:] > reach[:-1]])
    return list(zip(first[cuts].tolist(), reach[np.r_[cuts[1:], len(first)] - 1].tolist()))


def by_part(rows: np.ndarray, *columns: np.ndarray) -> pd.DataFrame:
    """Findings about rows, packed by the part of the texts that the rows lie in."""
    parts = rows >> np.uint64(ROW_BITS)
    order = np.argsort(parts, kind="stable")
    cuts = np.flatnonzero(np.r_[True, np.diff(parts[order].astype(np.int64)) > 0, True]) if len(rows) else np.zeros(1, int)
    return pd.DataFrame({"part": parts[order][cuts[:-1]].astype(np.int64),
                         "found": [pack(*(c[order[a:b]] for c in (rows, *columns))) for a, b in zip(cuts[:-1], cuts[1:])]})


def stored(found: DataFrame, columns: int, name: str) -> str:
    """Write findings, sorted by row and start, to one file for each part."""
    folder = fresh_dir(found.sparkSession, name)

    def store(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        held = unpack(rows["found"].to_list(), columns)
        write_array(folder, f"part-{key[0]}", np.stack(held)[:, np.lexsort((held[1], held[0]))])
        return pd.DataFrame({"n": [len(held[0])]})

    found.groupBy("part").applyInPandas(store, "n long").agg(F.sum("n")).first()
    return folder


class Findings:
    """What is stored about the rows of a part."""

    def __init__(self, folder: str, columns: int):
        self.folder, self.part, self.held, self.none = folder, None, None, np.zeros((columns, 0), np.uint64)

    def of(self, row: int) -> np.ndarray:
        if self.part != row >> ROW_BITS:
            self.part = row >> ROW_BITS
            try:
                self.held = read_array(self.folder, f"part-{self.part}")
            except FileNotFoundError:  # nothing was found in this part
                self.held = self.none
        a, b = np.searchsorted(self.held[0], np.array([row, row + 1], np.uint64))
        return np.asarray(self.held[:, a:b])


def same_anchor(texts: DataFrame, length: int, shards: int) -> DataFrame:
    """Repeated stretches by part: row, first and last string, and the anchor's key plus one if
    the stretch is the first of its kind but others share its anchor, or 0 if it is a repeat."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stretches, held, waiting = Stretches(length), [], 0

        def emptied() -> pa.RecordBatch:
            columns = [np.concatenate(c) for c in zip(*held)] if held else [np.zeros(0, np.uint64)] * 6
            order = np.argsort(columns[0])
            shard = ((columns[0][order] * np.uint64(shards)) >> np.uint64(KEY_BITS)).astype(np.int64) if shards < 1 << 15 \
                else (columns[0][order] % np.uint64(shards)).astype(np.int64)
            order = order[np.argsort(shard, kind="stable")]
            shard.sort()
            cuts = np.flatnonzero(np.r_[True, np.diff(shard) > 0, True]) if len(shard) else np.zeros(1, int)
            blocks = [pack(*(c[order[a:b]] for c in columns)) for a, b in zip(cuts[:-1], cuts[1:])]
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(shard[cuts[:-1]], pa.int64()), pa.array(blocks, pa.binary())],
                                              names=["shard", "stretches"])

        for batch in in_slices(batches):
            for row, place, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), text_bytes(batch.column(2))):
                if len(text) < length:
                    continue
                found = stretches.of(text)
                held.append([*found, *(np.full(len(found[0]), v, np.uint64) for v in (place + (1 << 63), row))])
                waiting += len(found[0])
                if waiting >= STRETCHES_AT_ONCE:
                    yield emptied()
                    waiting = 0
        yield emptied()

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        key, whole, first, last, place, row = unpack(rows["stretches"].to_list(), 6)
        order = np.lexsort((first, row, place, whole, key))
        new_key = np.r_[True, key[order][1:] != key[order][:-1]]
        new = new_key | np.r_[True, whole[order][1:] != whole[order][:-1]]
        anchor = np.cumsum(new_key) - 1
        shared = np.bincount(anchor, weights=new)[anchor] > 1
        told = ~new | shared
        order, new = order[told], new[told]
        return by_part(row[order], first[order], last[order], np.where(new, key[order] + np.uint64(1), np.uint64(0)))

    return texts.select("row", "place", "text").mapInArrow(send, "shard long, stretches binary") \
        .groupBy("shard").applyInPandas(compare, "part long, found binary")


def same_suffixes(texts: DataFrame, folder: str, length: int, shards: int) -> DataFrame:
    """Repeated strings within stretches that share an anchor but differ: row, first and last string, by part."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        findings = Findings(folder, 4)
        for batch in in_slices(batches):
            out = []
            for row, place, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), text_bytes(batch.column(2))):
                _, first, last, key = findings.of(row)
                for k in np.flatnonzero(key):
                    a, b = int(first[k]), int(last[k]) + length
                    out.append((int(key[k]) % shards, row, place, a, text[a:b]))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 5, kinds)],
                                             names=["shard", "row", "place", "first", "bytes"])

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        sizes = rows["bytes"].str.len().to_numpy(np.int64)
        strings = sizes - length + 1
        of = np.repeat(np.arange(len(rows)), strings)
        inside = np.arange(len(of)) - np.repeat(np.cumsum(strings) - strings, strings)
        order, group = sorted_suffixes(b"".join(rows["bytes"]), (np.cumsum(sizes) - sizes)[of] + inside, length)
        place, row, first = (rows[c].to_numpy(np.int64)[of] for c in ("place", "row", "first"))
        first = first + inside
        equal = np.r_[False, group[1:] == group[:-1]]
        some = order[equal | np.r_[equal[1:], False]]
        number = np.empty(len(of), np.int64)
        number[order] = group
        some = some[np.lexsort((first[some], row[some], place[some], number[some]))]
        again = some[np.flatnonzero(np.r_[False, number[some][1:] == number[some][:-1]])] if len(some) else some
        again = again[np.lexsort((first[again], row[again]))]
        new = np.r_[True, (np.diff(row[again]) != 0) | (np.diff(first[again]) > 1)][:len(again)]
        cuts = np.flatnonzero(new)
        ends = np.r_[cuts[1:], len(again)][:len(cuts)] - 1
        return by_part(*(c.astype(np.uint64) for c in (row[again[cuts]], first[again[cuts]], first[again[ends]])))

    return texts.select("row", "place", "text").mapInArrow(send, "shard long, row long, place long, first long, bytes binary") \
        .groupBy("shard").applyInPandas(compare, "part long, found binary")


def without_repeats(df: DataFrame, ident: str, text: str, length: int = 100) -> DataFrame:
    """(ident, n_bytes, removed, kept) for every row: the removed runs of bytes as (start, end),
    and the bytes that are left, which need not be whole characters.

    ``ident`` is a column of whole numbers.
    """
    if length < ANCHOR:
        raise ValueError(f"repeats have at least {ANCHOR} bytes")
    last = F.lit((1 << 63) - 1)
    texts = saved(df.select(F.monotonically_increasing_id().alias("row"), F.coalesce(F.col(ident).cast("long"), last).alias("place"),
                            F.col(ident), F.col(text).alias("text")).toDF("row", "place", "id", "text"), "repeat-texts")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    found = saved(same_anchor(texts, length, max(1, -(-size // SHARD_BYTES))), "repeat-stretches")
    differing = found.agg(F.sum(F.octet_length("found"))).first()[0] or 0
    anchors = stored(found, 4, "repeat-anchors")
    suffixes = stored(same_suffixes(texts, anchors, length, max(1, -(-differing * 8 // SUFFIX_BYTES))), 3, "repeat-suffixes")
    schema = T.StructType([T.StructField(ident, df.schema[ident].dataType), *T.StructType.fromDDL(
        "n_bytes long, removed array<struct<start: long, end: long>>, kept binary")])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stretches, strings = Findings(anchors, 4), Findings(suffixes, 3)
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in in_slices(batches):
            sizes, removed, kept = [], [], []
            for row, content in zip(batch.column(0).to_pylist(), text_bytes(batch.column(2))):
                whole, part = stretches.of(row), strings.of(row)
                first, end = np.concatenate([whole[1:3, whole[3] == 0], part[1:3]], axis=1).astype(np.int64)
                order = np.argsort(first, kind="stable")
                gone = spans(first[order], end[order] + length)
                edges = [0, *(p for span in gone for p in span), len(content)]
                sizes.append(len(content))
                removed.append([{"start": a, "end": b} for a, b in gone])
                kept.append(b"".join(content[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(sizes, pa.int64()), pa.array(removed, kind),
                                              pa.array(kept, pa.binary())], names=schema.names)

    return texts.select("row", "id", "text").mapInArrow(cut, schema)
