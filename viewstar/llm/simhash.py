"""Near-duplicate texts by SimHash, found through a Gray-order hierarchical index.

A fingerprint bit is set when more than half of a text's word shingles have it set
in their XXH64.  Two fingerprints that differ in few bits are linked, and groups
are what links connect.

The search is exact.  Distinct fingerprints are dealt into buckets by slices of
their bits: with one slice more than the bits that may differ, linked fingerprints
agree on a slice and meet in its bucket.  A bucket too large for one task is dealt
again by slices of its other bits, which loses no link.  Within a bucket,
fingerprints are sorted by Gray rank, so neighbours share most bits; nodes above
them hold the bits that all their members share.  Pairs of nodes are compared on
those bits first and whole groups dropped once the differences exceed the limit.

A bucket returns links that connect its groups, not all pairs, so a group of n near
copies costs n rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewstar.llm.columns import saved, with_computed
from viewstar.operators.components import connected_components

SEED = 42
NODE = 16
PAIRS_AT_ONCE = 1 << 20


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a text's word shingles (A-Z lower-cased, repeats count); no words: 0."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(joined, SEED)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b - 1], SEED)
                       for a, b in zip(starts, ends[shingle - 1:])], dtype=">u8")
    total = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        total += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * total > len(hashes)).tobytes(), "big")


def with_fingerprints(df: DataFrame, text: str, shingle: int, keep: list[str] | None = None) -> DataFrame:
    """``df`` (or ``keep``) and ``fingerprint``, the 64 bits as a signed long."""

    def compute(texts: list[bytes]) -> list[np.ndarray]:
        return [np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64)]

    return with_computed(df, text, "fingerprint long", compute, keep)


def gray_rank(bits: np.ndarray) -> np.ndarray:
    """Position of each value in the Gray code, where neighbours differ in one bit."""
    rank = bits.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _roots(parent: np.ndarray) -> np.ndarray:
    while True:
        up = parent[parent]
        if np.array_equal(up, parent):
            return parent
        parent = up


def _unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Connect a[i] with b[i]; parents point to smaller positions."""
    while True:
        ra, rb = parent[a], parent[b]
        apart = ra != rb
        if not apart.any():
            return parent
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(parent, np.maximum(ra, rb), np.minimum(ra, rb))
        parent = _roots(parent)


def group_within(buckets: np.ndarray, prints: np.ndarray, most: int) -> np.ndarray:
    """For each fingerprint, the position of the first one of its group in its bucket.

    ``buckets`` is sorted, and ``prints`` by Gray rank within a bucket.
    """
    n = len(prints)
    parent = np.arange(n)
    bucket_start = np.flatnonzero(np.r_[True, buckets[1:] != buckets[:-1]])
    within = np.arange(n) - np.repeat(bucket_start, np.diff(np.r_[bucket_start, n]))
    start = np.flatnonzero(within % NODE == 0)
    end = np.r_[start[1:], n]
    ones, zeros = np.bitwise_and.reduceat(prints, start), ~np.bitwise_or.reduceat(prints, start)
    shared = ones | zeros
    home = buckets[start]
    last = np.searchsorted(home, home, side="right")
    todo = last - np.arange(len(start))
    upto = np.cumsum(todo)
    at = 0
    while at < len(start):
        stop = max(at + 1, int(np.searchsorted(upto, (upto[at - 1] if at else 0) + PAIRS_AT_ONCE, "right")))
        count = todo[at:stop]
        a = np.repeat(np.arange(at, stop), count)
        b = a + np.arange(len(a)) - np.repeat(np.cumsum(count) - count, count)
        near = np.bitwise_count((ones[a] ^ ones[b]) & shared[a] & shared[b]) <= most
        a, b = a[near], b[near]
        for k in range(0, len(a), PAIRS_AT_ONCE // NODE ** 2 * 4):
            x, y = a[k:k + PAIRS_AT_ONCE // NODE ** 2 * 4], b[k:k + PAIRS_AT_ONCE // NODE ** 2 * 4]
            i = (start[x][:, None] + np.arange(NODE))[:, :, None]
            j = (start[y][:, None] + np.arange(NODE))[:, None, :]
            real = (i < end[x][:, None, None]) & (j < end[y][:, None, None]) & (i < j)
            i, j = (np.broadcast_to(v, real.shape)[real] for v in (i, j))
            apart = parent[i] != parent[j]
            i, j = i[apart], j[apart]
            linked = np.bitwise_count(prints[i] ^ prints[j]) <= most
            if linked.any():
                parent = _unite(parent, i[linked], j[linked])
        at = stop
    return parent


def _slices(bits: list[int], parts: int) -> list[int]:
    """Masks that split the given bits into ``parts`` even slices."""
    return [sum(1 << b for b in bits[k::parts]) for k in range(parts)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def fingerprint_links(prints: DataFrame, most: int, bucket_rows: int = 20_000) -> DataFrame:
    """(a, b): links that connect all distinct ``fingerprint`` values within ``most`` bits.

    ``bucket_rows`` bounds what one task compares at once; larger buckets are dealt
    again by their remaining bits until those are few enough to bound the bucket.
    """
    dealt = [((1 << 64) - 1, 0, prints.select("fingerprint").distinct())]
    ready = []
    while dealt:
        free, fixed, rows = dealt.pop()
        masks = _slices([b for b in range(64) if free >> b & 1], most + 1)
        rows = rows.select("fingerprint", F.explode(F.array(*[F.lit(_signed(fixed | m)) for m in masks])).alias("mask"))
        rows = rows.withColumn("bucket", F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask"))))
        remaining = 64 - (fixed | masks[-1]).bit_count()
        if remaining <= 14:
            ready.append(rows)
            continue
        rows = saved(rows, "fingerprint-buckets") if not ready and not dealt and not fixed else rows
        large = rows.groupBy("bucket").count().where(F.col("count") > bucket_rows).select("bucket", "count")
        if large.isEmpty():
            ready.append(rows)
            continue
        ready.append(rows.join(large, "bucket", "left_anti"))
        for mask in masks:
            again = rows.where(F.col("mask") == _signed(fixed | mask)).join(large, "bucket", "left_semi")
            dealt.append((free & ~mask, fixed | mask, again.select("fingerprint")))
    buckets = ready[0]
    for more in ready[1:]:
        buckets = buckets.unionByName(more)

    def link(bucket: np.ndarray, found: np.ndarray) -> pd.DataFrame:
        order = np.lexsort((gray_rank(found), bucket))
        bucket, found = bucket[order], found[order]
        first = group_within(bucket, found, most)
        tied = first != np.arange(len(first))
        return pd.DataFrame({"a": found[tied].view(np.int64), "b": found[first[tied]].view(np.int64)})

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        rows = 0
        for batch in batches:
            if not len(batch):
                continue
            held.append(batch)
            rows += len(batch)
            if rows < 2 * bucket_rows or held[0]["bucket"].iat[0] == batch["bucket"].iat[-1]:
                continue
            whole = pd.concat(held)
            bucket = whole["bucket"].to_numpy()
            cut = int(np.flatnonzero(bucket != bucket[-1])[-1]) + 1
            yield link(bucket[:cut], whole["fingerprint"].to_numpy()[:cut].view(np.uint64))
            held, rows = [whole.iloc[cut:]], len(whole) - cut
        if rows:
            whole = pd.concat(held)
            yield link(whole["bucket"].to_numpy(), whole["fingerprint"].to_numpy().view(np.uint64))

    return (buckets.select("bucket", "fingerprint").repartition("bucket").sortWithinPartitions("bucket")
            .mapInPandas(search, "a long, b long"))


def near_duplicate_groups(df: DataFrame, ident: str, text: str, shingle: int = 4, most: int = 4) -> DataFrame:
    """(ident, fingerprint, component_id) for every row of ``df``.

    ``component_id`` is the smallest id among the texts reachable through links of at
    most ``most`` differing bits, the text itself included.  Null, empty and
    white-space texts have fingerprint zero and are linked like any other.  Rows that
    share an id each get a row; a null id never names a group, so a group without any
    other id has a null ``component_id``.
    """
    rows = saved(with_fingerprints(df, text, shingle, keep=[ident]), "fingerprints")
    lowest = rows.groupBy("fingerprint").agg(F.min(ident).alias("lowest"))
    groups = connected_components(fingerprint_links(rows, most)).select(
        F.col("node").alias("fingerprint"), F.col("component").alias("root"))
    linked = lowest.join(groups, "fingerprint")
    lowest_linked = linked.groupBy("root").agg(F.min("lowest").alias("component_id"))
    of_print = (lowest.join(groups, "fingerprint", "left").join(lowest_linked, "root", "left")
                .select("fingerprint", F.coalesce("component_id", "lowest").alias("component_id")))
    return rows.join(of_print, "fingerprint").select(ident, "fingerprint", "component_id")


def drop_near_copies(df: DataFrame, ident: str, text: str, shingle: int = 4, most: int = 4) -> DataFrame:
    """``df`` with one row of each group of near copies, the one with the smallest id.

    Rows are told apart by id and text, so rows that share an id but not a text are judged
    each on its own, and null ids come first.  Rows equal in both are one document.
    """
    key = F.struct(F.col(ident).alias("id"), F.xxhash64(text).alias("text"))
    groups = saved(near_duplicate_groups(df.select(key.alias("key"), text), "key", text, shingle, most), "near-copies")
    copies = groups.where("key != component_id").select(F.col("key").alias("_copy")).distinct()
    kept = df.join(copies, key == F.col("_copy"), "left_anti")
    repeated = groups.groupBy("key").count().where("count > 1")
    return kept if repeated.isEmpty() else kept.dropDuplicates([ident, text])
