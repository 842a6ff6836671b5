"""Packing texts into sequences of fixed capacity with a grouping genetic algorithm.

Texts are turned into token ids and cut into pieces that fit a sequence.  Pieces are
dealt at random into blocks of bounded size.  Several islands, each in a task of its
own, evolve packings of the same block: a child takes over whole well-filled sequences
from one parent, gives up the other parent's sequences that hold the same pieces, and
places the displaced pieces by best fit.  Between epochs every island sends its best
packing to the others.  The best packing of a block in the end is the one returned.

Null and empty texts are one piece that holds the end mark alone.  Repeated rows are
packed one by one, each in its own place.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewstar.llm.columns import saved, with_computed

SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
BLOCK_PIECES = 4096
POPULATION = 4
CHILDREN = 12
PIECE_FIELDS = "pieces array<struct<piece: int, start: bigint, length: bigint, ids_crc32: bigint>>"


def byte_encoder(vocabulary: bytes, special: bool = True) -> Callable[[str], np.ndarray]:
    """Encode with the byte-level BPE vocabulary of a tokenizer file's JSON.

    Its ids rise in the order of its merges, so they serve as merge ranks.  Strings of special
    tokens inside a text become those tokens, or are ordinary text if ``special`` is false.
    """
    import tiktoken

    spec = json.loads(vocabulary)
    marks = {t["content"]: t["id"] for t in spec.get("added_tokens", []) if t.get("special")}
    ranks = {token: i for i, token in token_bytes(spec).items() if i not in marks.values()}
    encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=marks if special else {})
    return lambda text: encoding.encode_to_numpy(text, allowed_special="all", disallowed_special=())


def token_bytes(spec: dict) -> dict[int, bytes]:
    """The bytes that each id of a byte-level tokenizer file stands for."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    byte_of = {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}
    special = {t["id"]: t["content"].encode() for t in spec.get("added_tokens", []) if t.get("special")}
    return {i: special.get(i) or bytes(byte_of[c] for c in token) for token, i in spec["model"]["vocab"].items()} | special


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a text's pieces: all full but the first, which may be shorter."""
    first = length % capacity or capacity
    return [(0, min(first, length))] + [(at, capacity) for at in range(first, length, capacity)]


def token_pieces(df: DataFrame, text: str, tokenizer: str, capacity: int, end_id: int = 0,
                 keep: list[str] | None = None) -> DataFrame:
    """``keep`` and one row per piece: piece, start, length and ids_crc32, the checksum of
    its little-endian 32-bit ids.  ``tokenizer`` is a file on the machine that runs this
    function; tasks get its content."""
    with open(tokenizer, "rb") as file:
        vocabulary = df.sparkSession.sparkContext.broadcast(file.read())

    made: list[Callable] = []

    def compute(texts: list[bytes]) -> list[list]:
        if not made:  # once a task
            made.append(byte_encoder(vocabulary.value))
        encode, out = made[0], []
        for text in texts:
            ids = np.append(encode(text.decode("utf-8", "replace")), np.uint32(end_id)).astype("<u4")
            out.append([{"piece": k, "start": at, "length": n, "ids_crc32": zlib.crc32(ids[at:at + n].tobytes())}
                        for k, (at, n) in enumerate(cut(len(ids), capacity))])
        return [out]

    kept = [c for c in (df.columns if keep is None else keep)
            if c.lower() not in ("piece", "start", "length", "ids_crc32")]
    return with_computed(df, text, PIECE_FIELDS, compute, kept).select(*kept, F.inline("pieces"))


def best_fit(order: list[int], lengths: list[int], bin_of: np.ndarray, free: list[int], capacity: int) -> None:
    """Put each piece into the fullest sequence that has room, or into a new one."""
    bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    spaces = 0
    for b, space in enumerate(free):
        bins[space].append(b)
        spaces |= 1 << space
    for i in order:
        length = lengths[i]
        fitting = spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            b = bins[space].pop()
            if not bins[space]:
                spaces ^= 1 << space
        else:
            space, b = capacity, len(free)
            free.append(capacity)
        free[b] = left = space - length
        bin_of[i] = b
        bins[left].append(b)
        spaces |= 1 << left


def crossover(a: np.ndarray, b: np.ndarray, lengths: np.ndarray, capacity: int, rng: np.random.Generator) -> np.ndarray:
    """``a`` with some of the well-filled sequences of ``b`` in place of its own."""
    filled = np.bincount(b, weights=lengths)
    chosen = (filled >= np.median(filled)) & (rng.random(len(filled)) < 0.5)
    injected = chosen[b]
    space = capacity - np.bincount(a, weights=lengths).astype(np.int64)
    given_up = rng.random(len(space)) < np.minimum(space / capacity * 4, 0.5)
    given_up[a[injected]] = True
    staying = ~given_up[a] & ~injected
    child = np.empty(len(a), np.int64)
    _, child[staying] = np.unique(a[staying], return_inverse=True)
    n = int(child[staying].max(initial=-1)) + 1
    _, renamed = np.unique(b[injected], return_inverse=True)
    child[injected] = renamed + n
    placed = staying | injected
    free = (capacity - np.bincount(child[placed], weights=lengths[placed])).astype(np.int64).tolist()
    best_fit(np.flatnonzero(~placed).tolist(), lengths.tolist(), child, free, capacity)
    return child


def fitness(bins: np.ndarray, lengths: np.ndarray, capacity: int) -> float:
    """Fewer sequences first, then uneven filling, which leaves room in few places."""
    filled = np.bincount(bins, weights=lengths) / capacity
    return -len(filled) + float((filled ** 2).sum() / len(filled))


def evolve(lengths: np.ndarray, elites: list[np.ndarray], capacity: int, seed: list[int],
           children: int = CHILDREN) -> np.ndarray:
    """The best packing found of pieces sorted from long to short: a sequence per piece."""
    rng = np.random.default_rng(seed)
    least = -(-int(lengths.sum()) // capacity)
    people = list(elites)
    while len(people) < POPULATION:
        noise = rng.uniform(0.8, 1.0, len(lengths)) if people else 1.0
        bins = np.empty(len(lengths), np.int64)
        best_fit(np.argsort(-lengths * noise, kind="stable").tolist(), lengths.tolist(), bins, [], capacity)
        people.append(bins)
        if bins.max() + 1 == least:
            return bins
    worth = [fitness(p, lengths, capacity) for p in people]
    for _ in range(children):
        if people[int(np.argmax(worth))].max() + 1 == least:
            break
        a, b = rng.choice(len(people), 2, replace=False)
        child = crossover(people[a], people[b], lengths, capacity, rng)
        worst, value = int(np.argmin(worth)), fitness(child, lengths, capacity)
        if value > worth[worst]:
            people[worst], worth[worst] = child, value
    return people[int(np.argmax(worth))]


def pack(pieces: DataFrame, length: str, capacity: int, islands: int = 2, epochs: int = 2) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the place in the sequence.

    Lengths lie between 1 and ``capacity``.  Columns named like the new ones are replaced.
    """
    kept = [c for c in pieces.columns if c.lower() not in ("sequence_id", "offset")]
    rows = saved(pieces.select(F.struct(*kept).alias("piece"), F.col(length).alias("length"),
                               F.monotonically_increasing_id().alias("row")), "pieces")
    full = rows.where(F.col("length") == capacity).select(
        "piece.*", (-1 - F.col("row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    partial = rows.where(F.col("length") < capacity)
    blocks = max(1, -(-partial.count() // BLOCK_PIECES))
    members = F.sort_array(F.collect_list(F.struct("length", "row", "piece")), asc=False)
    dealt = saved(partial.groupBy(F.pmod(F.xxhash64("row"), F.lit(blocks)).alias("_block")).agg(members.alias("_members")),
                  "piece-blocks")

    def run(epoch: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
        def on_islands(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for block, island, lengths, elites in batch.itertuples(index=False):
                    sizes = np.asarray(lengths, np.int64)
                    found = evolve(sizes, [np.asarray(e, np.int64) for e in elites], capacity, [block, island, epoch])
                    yield pd.DataFrame({"_block": [block], "worth": [fitness(found, sizes, capacity)],
                                        "bins": [found], "offsets": [offsets(found, sizes)]})
        return on_islands

    lengths = dealt.select("_block", F.col("_members.length").alias("lengths"))
    state = lengths.withColumn("elites", F.array().cast("array<array<bigint>>"))
    for epoch in range(epochs):
        evolved = (state.select("_block", F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island"), "lengths", "elites")
                   .repartition("_block", "island")
                   .mapInPandas(run(epoch), "_block long, worth double, bins array<bigint>, offsets array<bigint>")
                   .groupBy("_block").agg(F.collect_list("bins").alias("elites"),
                                          F.max_by(F.struct("bins", "offsets"), "worth").alias("best")))
        state = lengths.join(evolved.select("_block", "elites"), "_block")
    placed = (dealt.join(evolved.select("_block", "best"), "_block")
              .select("_block", F.inline(F.arrays_zip(F.col("_members").alias("member"), F.col("best.bins").alias("bin"),
                                                      F.col("best.offsets").alias("at")))))
    return full.union(placed.select("member.piece.*",
                                    (F.col("_block") * (1 << 20) + F.col("bin")).alias("sequence_id"),
                                    F.col("at").alias("offset")))


def offsets(bins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Where each piece begins when a sequence's pieces follow each other."""
    order = np.argsort(bins, kind="stable")
    ends = np.cumsum(lengths[order])
    begins = ends - lengths[order]
    first = np.r_[True, bins[order][1:] != bins[order][:-1]]
    out = np.empty(len(bins), np.int64)
    out[order] = begins - np.repeat(begins[first], np.diff(np.r_[np.flatnonzero(first), len(bins)]))
    return out
