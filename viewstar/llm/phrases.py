"""Phrases that occur more often than their parts suggest, by direct-address tiling.

Words that are frequent enough to be in a phrase are numbered by frequency within their
language.  The table of all pairs of such words is cut into tiles by the remainders of both
numbers, so that each tile gets its share of frequent words, and one frequent word is
spread over a row of tiles.  Within a tile the quotients are numbers by frequency again:
pairs of small ones are counted in a dense array addressed by the pair, all others as sorted
coordinates.  Frequent pairs are ranked anew and take the place of the first word, so the
same step counts them with the word that follows, and so on for longer phrases.

Tasks count what they read before they send it.  Tiles grow in number with the texts, and
large tables are dealt to them in several steps, each of which splits tiles further and
merges the counts of up to ``FAN`` tasks.  So neither a task nor the number of blocks sent
outgrows the table.  Word numbers reach the texts by a join on each portion's own list of words.

Words are runs of characters other than space and tab, A-Z lower-cased.  Phrases end at
punctuation and at line ends.  Texts without a language count as ``und``; null and empty texts
have no words.  Repeated rows count one by one.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewstar.llm.arrays import pack, unpack
from viewstar.llm.columns import saved, text_bytes

BREAK = b"\xff"
_BREAKS = bytes(0xFF if chr(b) in ".,;:!?\n\x0b\x0c\r" else b for b in range(256))
PORTION_WORDS, WORDS_AT_ONCE = 1 << 20, 1 << 21
TILE_WORDS = 1 << 22
#: Sides of a tile are split into at most so many in one step; at most so many parts are merged at once.
SPLIT, FAN = 32, 256
UNDETERMINED = "und"
#: Numbers below this are addressed directly, if a tile has enough such pairs to fill the array.
HEAD, LEAST_FILLED = 1024, 1 / 16


def words_of(text: bytes) -> list[bytes]:
    """A text's words, and ``BREAK`` where a phrase must end."""
    return text.lower().translate(_BREAKS).replace(BREAK, b" \xff ").split()


def portions_of(texts: DataFrame, size: int) -> DataFrame:
    """Texts of one language joined to portions of about ``size`` words: its different words
    with their counts, and the text as places in that list, where 0 is a break."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = count(TaskContext.get().partitionId() << 32)
        held: dict = {}

        def emptied() -> pa.RecordBatch:
            rows = []
            for lang, (places, stream) in held.items():
                at = np.fromiter(stream, np.uint32, len(stream))
                rows.append((next(number), lang, list(places), np.bincount(at, minlength=len(places)), at.tobytes()))
            held.clear()
            columns = list(zip(*rows)) if rows else [[]] * 5
            kinds = (pa.int64(), pa.string(), pa.list_(pa.binary()), pa.list_(pa.int64()), pa.binary())
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                              names=["portion", "lang", "words", "times", "stream"])

        waiting = 0
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1))):
                if lang not in held:
                    places = defaultdict(count().__next__)
                    held[lang] = places, [places[BREAK]]
                places, stream = held[lang]
                words = words_of(text)
                stream.extend(map(places.__getitem__, words))
                stream.append(0)
                waiting += len(words)
                if waiting >= size:
                    yield emptied()
                    waiting = 0
        yield emptied()

    return texts.mapInArrow(run, "portion long, lang string, words array<binary>, times array<long>, stream binary")


def pair_ranks(left: np.ndarray, right: np.ndarray, weights: np.ndarray, least: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rank by frequency of every entry's pair, -1 if its weights add up to less than
    ``least``; for every rank, an entry with that pair and the sum."""
    dense = (left < HEAD) & (right < HEAD)
    if dense.sum() < HEAD * HEAD * LEAST_FILLED:
        dense[:] = False
    cell = left[dense].astype(np.int64) * HEAD + right[dense].astype(np.int64)
    keys, at = np.unique(left[~dense].astype(np.uint64) << np.uint64(32) | right[~dense].astype(np.uint64), return_inverse=True)
    group = np.empty(len(left), np.int64)
    group[dense], group[~dense] = cell + len(keys), at
    cells = len(keys) + (HEAD * HEAD if len(cell) else 0)
    sums = np.zeros(cells, np.int64)
    # Halves keep sums of floating point numbers exact.
    for shift, part in ((32, weights >> 32), (0, weights & 0xFFFFFFFF)):
        if shift == 0 or part.any():
            sums += np.bincount(group, part, minlength=cells).astype(np.int64) << shift
    kept = np.flatnonzero(sums >= max(least, 1))
    kept = kept[np.argsort(-sums[kept], kind="stable")]
    rank = np.full(cells, -1, np.int64)
    rank[kept] = np.arange(len(kept))
    entry = np.zeros(cells, np.int64)
    entry[group] = np.arange(len(left))
    return rank[group], entry[kept], sums[kept]


def merged_runs(runs: list[np.ndarray], weights: np.ndarray, tiles: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Different runs of words with their summed weights."""
    rank, entry = runs[0] // tiles, np.arange(len(weights))
    for k, word in enumerate(runs[1:], start=1):
        rank, entry, sums = pair_ranks(rank, word // (tiles if k == 1 else 1), weights)
    return [r[entry] for r in runs], sums


def frequent_runs(runs: list[np.ndarray], weights: np.ndarray, tiles: int, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(words, counts) of the runs of two words, of three and so on, that occur at least ``least`` times."""
    rank = runs[0] // tiles
    for k in range(1, len(runs)):
        rank, entry, sums = pair_ranks(rank, runs[k] // (tiles if k == 1 else 1), weights, least)
        yield np.stack([r[entry] for r in runs[:k + 1]], axis=1), sums
        going = rank >= 0
        if k + 1 < len(runs):
            going &= runs[k + 1] > 0
        runs, weights, rank = [r[going] for r in runs], weights[going], rank[going]


def ranked_words(counts: DataFrame) -> DataFrame:
    """(lang, word, times) with ``id``, from 1 for the most frequent word of each language.

    Rows are sorted into ranges; an id is the place in the range plus what lies before it."""
    rows = saved(counts.repartitionByRange("lang", F.desc("times"), "word").sortWithinPartitions("lang", F.desc("times"), "word")
                 .withColumn("_row", F.monotonically_increasing_id()), "phrase-words")
    first = rows.groupBy(F.shiftright("_row", 33).alias("_range"), "lang").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    before = Window.partitionBy("lang").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    first = first.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return saved(rows.withColumn("_range", F.shiftright("_row", 33)).join(first, ["_range", "lang"])
                 .select("lang", "word", "times", (F.col("_row") - F.col("_first") + F.col("_before") + 1).alias("id")), "phrase-ids")


def dealt(lang: str, part: int, runs: list[np.ndarray], weights: np.ndarray, grid: int) -> pa.RecordBatch:
    """Counts of different runs, packed by the tile of a grid that their first two words fall in."""
    home = runs[0] % grid * grid + runs[1] % grid
    order = np.argsort(home, kind="stable")
    cuts = np.flatnonzero(np.r_[True, np.diff(home[order].astype(np.int64)) > 0, True])
    blocks = []
    for a, b in zip(cuts[:-1], cuts[1:]):
        own, times = merged_runs([r[order[a:b]] for r in runs], weights[order[a:b]], grid)
        by_run = np.lexsort(own[::-1])
        blocks.append(pack(*(c[by_run] for c in (*own, times))))
    columns = [lang] * len(blocks), home[order][cuts[:-1]], [part] * len(blocks), blocks
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.string(), pa.int64(), pa.int64(), pa.binary()))],
                                      names=["lang", "tile", "part", "counts"])


def runs_of(places: np.ndarray, ids: np.ndarray, numbers: np.ndarray, longest: int) -> list[np.ndarray]:
    """Every run of numbered words in a portion, column by column, 0 where it has ended."""
    number_at = np.zeros(int(max(places.max(initial=0), ids.max(initial=0))) + 1, np.int64)
    number_at[ids] = numbers
    text = number_at[places]
    runs = [np.r_[text[k:], np.zeros(k, np.int64)][:len(text)] for k in range(longest)]
    for k in range(1, longest):
        runs[k] = np.where(runs[k - 1] > 0, runs[k], 0)
    pairs = runs[1] > 0
    return [r[pairs] for r in runs]


def counted_runs(streams: DataFrame, longest: int, grid: int) -> DataFrame:
    """Packed counts of the runs in (lang, stream, ids) rows, by tile."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, waiting, part = defaultdict(list), 0, TaskContext.get().partitionId()

        def emptied() -> Iterator[pa.RecordBatch]:
            for lang, found in held.items():
                runs = [np.concatenate(c) for c in zip(*found)]
                if len(runs[0]):
                    yield dealt(lang, part, runs, np.ones(len(runs[0]), np.int64), grid)
            held.clear()

        for batch in batches:
            for lang, stream, ids in zip(*(batch.column(k) for k in range(3))):
                at, numbers = (c.to_numpy() for c in ids.values.flatten())
                held[lang.as_py()].append(runs_of(np.frombuffer(stream.as_buffer(), np.uint32), at, numbers, longest))
                waiting += len(stream.as_buffer()) // 4
                if waiting >= WORDS_AT_ONCE:
                    yield from emptied()
                    waiting = 0
        yield from emptied()

    return streams.mapInArrow(run, "lang string, tile long, part long, counts binary")


def frequent_phrases(streams: DataFrame, words: int, longest: int, least: int, tile_words: int = TILE_WORDS) -> DataFrame:
    """(lang, ids, times) of the runs of two to ``longest`` numbered words that occur ``least`` times or more."""
    side = max(1, int(np.ceil(np.sqrt(words / tile_words))))
    grids = [side]
    while grids[0] > SPLIT:
        grids.insert(0, -(-grids[0] // SPLIT))
    grids = [int(np.prod([grids[0]] + [SPLIT] * k)) for k in range(len(grids))]
    found = saved(counted_runs(streams, longest, grids[0]), "phrase-counts")
    parts, grid = found.select("part").distinct().count(), grids.pop(0)

    def merge(group: int, to: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
        def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
            *runs, times = (c.astype(np.int64) for c in unpack(rows["counts"].to_list(), longest + 1))
            return dealt(key[0], int(key[2]), runs, times, to).to_pandas()
        return run

    while grids or parts > FAN:
        parts, to = -(-parts // FAN), grids.pop(0) if grids else grid
        found = found.groupBy("lang", "tile", F.pmod(F.xxhash64("part"), F.lit(parts)).alias("part")) \
            .applyInPandas(merge(grid, to), "lang string, tile long, part long, counts binary")
        grid = to

    def count_tile(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        *runs, times = (c.astype(np.int64) for c in unpack(rows["counts"].to_list(), longest + 1))
        found = [pd.DataFrame({"lang": key[0], "ids": pd.Series(list(ids), dtype=object), "times": n}) for ids, n in frequent_runs(runs, times, grid, least)]
        return pd.concat(found, ignore_index=True)

    return found.groupBy("lang", "tile").applyInPandas(count_tile, "lang string, ids array<long>, times long")


def top_phrases(df: DataFrame, text: str, lang: str, longest: int = 3, least: int = 10, inside: int = 50,
                top: int = 2000) -> DataFrame:
    """Each language's ``top`` phrases of two to ``longest`` words: lang, rank, phrase, a, l, r, n, score.

    ``a`` is how often the phrase occurs, ``l`` and ``r`` how often its two parts do, cut where
    the ``score`` floor(1000000 a a / (l r)) is lowest, and ``n`` counts the language's words.
    Phrases that occur fewer than ``least`` times are left out, and so are those within a
    longer one that occurs at least ``inside`` percent as often.
    """
    texts = df.select(F.coalesce(F.col(lang), F.lit(UNDETERMINED)).alias("lang"), F.col(text).alias("text"))
    portions = saved(portions_of(texts, PORTION_WORDS), "phrase-portions")
    totals = portions.groupBy("lang").agg(F.sum(F.expr("aggregate(times, 0L, (s, x) -> s + x) - times[0]")).alias("n"))
    each = portions.select("lang", F.inline(F.arrays_zip("words", "times"))).where(F.col("words") != F.lit(BREAK))
    words = ranked_words(each.groupBy("lang", F.col("words").alias("word")).agg(F.sum("times").alias("times")).where(F.col("times") >= least))

    listed = portions.select("portion", "lang", F.posexplode("words").alias("at", "word"))
    ids = listed.join(words, ["lang", "word"]).groupBy("portion").agg(F.collect_list(F.struct("at", "id")).alias("ids"))
    streams = portions.select("portion", "lang", "stream").join(ids, "portion").select("lang", "stream", "ids")
    size = totals.agg(F.sum("n")).first()[0] or 0
    runs = saved(frequent_phrases(streams, size, longest, least), "phrases")

    shorter = F.flatten(F.transform(F.sequence(F.lit(2), F.size("ids") - 1), lambda n: F.transform(
        F.sequence(F.lit(1), F.size("ids") - n + 1), lambda at: F.slice("ids", at, n))))
    within = (runs.where(F.size("ids") > 2).select("lang", "times", F.explode(shorter).alias("ids"))
              .groupBy("lang", "ids").agg(F.max("times").alias("longer")))
    kept = runs.join(within, ["lang", "ids"], "left").where(F.expr(f"longer IS NULL OR 100 * longer < {inside} * times"))
    parts = words.select("lang", F.array("id").alias("part"), "times").union(runs)
    cuts = kept.select("lang", "ids", F.col("times").alias("a"), F.explode(F.sequence(F.lit(1), F.size("ids") - 1)).alias("k"))
    scored = (cuts.withColumn("part", F.slice("ids", F.lit(1), F.col("k"))).join(parts.withColumnRenamed("times", "l"), ["lang", "part"])
              .withColumn("part", F.slice("ids", F.col("k") + 1, F.size("ids"))).join(parts.withColumnRenamed("times", "r"), ["lang", "part"])
              .withColumn("score", F.expr("(1000000 * CAST(a AS DECIMAL(16, 0)) * a) DIV (CAST(l AS DECIMAL(19, 0)) * CAST(r AS DECIMAL(19, 0)))"))
              .groupBy("lang", "ids", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"))
    first = scored.withColumn("_place", F.rank().over(best)).where(F.col("_place") <= top)
    spelt = (first.select("lang", "ids", "a", "cut", F.posexplode("ids").alias("at", "id")).join(words.select("lang", "id", "word"), ["lang", "id"])
             .groupBy("lang", "ids", "a", "cut").agg(F.sort_array(F.collect_list(F.struct("at", F.col("word").cast("string").alias("word")))).alias("words"))
             .select("lang", F.array_join("words.word", " ").alias("phrase"), "a", "cut.l", "cut.r", "cut.score"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (spelt.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
