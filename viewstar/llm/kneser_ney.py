"""Scoring texts with an interpolated modified Kneser-Ney model of any order from two.

Spark counts all words of the training texts first and numbers them, frequent words lowest,
then counts the runs of ``order`` successive words (grams).  Words are known by 48-bit
hashes.  Tasks send their counts as compressed arrays of word numbers to the
shard that the gram's hash belongs to, so the pairs of a very frequent word spread over all
shards; each shard merges what it gets, stores sorted hash arrays, and sends on what it
knows of the grams one word shorter, down to single words.  The number of shards follows
the size of the texts.  Scoring tasks map the arrays into memory, sort the grams they ask
for, and read each array from front to back.

A gram hw seen n times has probability (n - D(n)) / c(h) + g(h) P(w after h without its
first word), where c(h) is the sum of n over all words after h and g(h) is the mass the
discounts D free there.  For grams shorter than the order, n is the number of different
words before them.  The last step is an equal share for every word, one unknown word
included.  Discounts come from the counts of counts of each length.

Words are runs of characters other than ASCII white space with A-Z lower-cased; every
text ends in an end mark, which counts as a word, and begins after begin marks.  A null
text is the end mark alone.  Without training texts every word is equally likely.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewstar.llm.arrays import merged, pack, read_array, unpack, write_array
from viewstar.llm.columns import in_slices, text_bytes, with_computed
from viewstar.session import fresh_dir

HASH_BITS = 48
END = xxhash.xxh3_64_intdigest(b"\nend") >> (64 - HASH_BITS)
#: Numbers of the begin mark and of words that no training text has; others lie between.
BEGIN, UNKNOWN = 0, 2 ** 63
SHARD_BYTES = 10 << 20
WORDS_AT_ONCE = 1 << 20


def word_hashes(text: bytes) -> np.ndarray:
    """Hashes of a text's words and of the end mark."""
    words = text.lower().split()
    found = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)) >> np.uint64(64 - HASH_BITS)
    return np.append(found, np.uint64(END))


def in_portions(texts: Iterable[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(word hashes, first position of each text) for runs of whole texts."""
    held, size = [], 0
    for text in texts:
        held.append(word_hashes(text))
        size += len(held[-1])
        if size >= WORDS_AT_ONCE:
            yield np.concatenate(held), np.cumsum([0, *(len(h) for h in held[:-1])])
            held, size = [], 0
    if held:
        yield np.concatenate(held), np.cumsum([0, *(len(h) for h in held[:-1])])


def texts_of(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
    """The first column's texts, a few of which are copied at a time."""
    for batch in in_slices(batches):
        yield from text_bytes(batch.column(0))


def grams_of(words: np.ndarray, starts: np.ndarray, order: int) -> list[np.ndarray]:
    """The gram that ends at each word: ``order`` columns, the last of which is ``words``."""
    grams = [words]
    for _ in range(order - 1):
        before = np.r_[np.uint64(BEGIN), grams[0][:-1]]
        before[starts] = BEGIN
        grams.insert(0, before)
    return grams


def pack_grams(grams: list[np.ndarray], values: list[np.ndarray]) -> bytes:
    """Grams and their numbers, compressed; sorted first words take next to no room."""
    order = np.argsort(grams[0])
    return pack(*(c[order] for c in (*grams, *values)))


def merged_grams(grams: list[np.ndarray], values: list[np.ndarray],
                 shards: int) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Keys of the distinct grams in order, the grams, and their summed ``values``."""
    keys = gram_keys(grams, shards)
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sums = [narrowed(np.add.reduceat(v[order], first, dtype=np.uint64)) for v in values]
    order = order[first]
    return keys[first], [g[order] for g in grams], sums


def narrowed(column: np.ndarray) -> np.ndarray:
    """The same whole numbers in the smallest type that holds them."""
    return column.astype(np.min_scalar_type(column.max(initial=0)))


def gram_hashes(grams: list[np.ndarray]) -> np.ndarray:
    key = np.zeros(len(grams[0]), np.uint64)
    for words in grams:
        key *= np.uint64(0x9E3779B97F4A7C15)
        key += words
        key ^= key >> np.uint64(32)
        key *= np.uint64(0xD6E8FEB86659FD93)
        key ^= key >> np.uint64(32)
    return key


def gram_keys(grams: list[np.ndarray], shards: int) -> np.ndarray:
    """Each gram's shard in 16 bits, and 48 bits of its hash.  Longer grams that differ in their
    first words only share a shard, so it knows most of what comes before their last two."""
    hashes = gram_hashes(grams)
    shard = even_shard(hashes if len(grams) < 3 else gram_hashes(grams[-2:]), shards)
    return shard << np.uint64(HASH_BITS) | hashes >> np.uint64(64 - HASH_BITS)


def even_shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each 64-bit hash: even ranges of hashes, in order."""
    return ((hashes >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)


def by_shard(sorted_shards: np.ndarray, shards: int) -> Iterator[tuple[int, slice]]:
    """The shards that occur, and where each one's rows lie."""
    cuts = np.searchsorted(sorted_shards, np.arange(shards + 1, dtype=np.uint64))
    for shard in np.flatnonzero(np.diff(cuts)).tolist():
        yield shard, slice(cuts[shard], cuts[shard + 1])


def halves(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The 48 bits of keys that differ within a shard, as 32 bits and 16 more."""
    return (keys >> np.uint64(16)).astype(np.uint32), keys.astype(np.uint16)


def write_counts(folder: str, name: str, keys: np.ndarray, values: list[np.ndarray]) -> None:
    """Sorted keys of a shard and their numbers in one file: six bytes for each key, one for each
    number, and those numbers that need more in a list of (place, number)."""
    flat = np.stack(values, axis=1).reshape(-1)
    large = np.flatnonzero(flat >= 255)
    head = np.array([len(keys), len(large)], np.uint64)
    parts = [head, large.astype(np.uint64), flat[large].astype(np.uint64), *halves(keys), np.minimum(flat, 255).astype(np.uint8)]
    write_array(folder, name, np.concatenate([part.view(np.uint8) for part in parts]))


def read_counts(folder: str, name: str, asked: np.ndarray, columns: int) -> np.ndarray:
    """One row of numbers for each asked key, in order; zeros for keys that are not stored."""
    file = np.asarray(read_array(folder, name))
    n, more = file[:16].view(np.uint64).tolist()
    ends = np.cumsum([16, 8 * more, 8 * more, 4 * n, 2 * n]).tolist()
    large, numbers, high, low = (file[a:b].view(t) for a, b, t in zip(ends, ends[1:], (np.uint64, np.uint64, np.uint32, np.uint16)))
    asked_high, asked_low = halves(asked)
    place = np.minimum(np.searchsorted(high, asked_high), n - 1)
    same = high[place] == asked_high
    hit = same & (low[place] == asked_low)
    rest = np.flatnonzero(same & ~hit)
    while len(rest):  # few keys share their first 32 bits
        place[rest] += 1
        rest = rest[place[rest] < n]
        rest = rest[high[place[rest]] == asked_high[rest]]
        equal = low[place[rest]] == asked_low[rest]
        hit[rest[equal]] = True
        rest = rest[~equal]
    hit = np.flatnonzero(hit)
    small = file[ends[-1]:].reshape(n, columns)[place[hit]]
    found = np.zeros((len(asked), columns))
    found[hit] = small
    row, column = np.nonzero(small == 255)
    found[hit[row], column] = numbers[np.searchsorted(large, (place[hit[row]] * columns + column).astype(np.uint64))]
    return found


def counts_of_counts(counts: np.ndarray) -> list[int]:
    return np.bincount(np.minimum(counts, 5).astype(np.int64), minlength=6)[1:5].tolist()


def discounts(n: list[int]) -> np.ndarray:
    """What is taken off a count of 0, 1, 2, and 3 or more."""
    n1, n2, n3, n4 = n
    if not (n1 and n2 and n3):
        return np.array([0, 0.5, 0.75, 0.9])
    y = n1 / (n1 + 2 * n2)
    raw = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return np.array([0, *(min(max(d, 0.05), k - 0.05) for k, d in enumerate(raw, start=1))])


@dataclass(frozen=True)
class WordModel:
    """Where the arrays lie, and the few numbers that hold for the whole corpus."""

    folder: str
    order: int
    shards: int
    tokens: int
    vocabulary: int
    pairs: int
    #: For grams of one word, two words and so on: how many have a count of 1, 2, 3 and 4.
    gram_counts: tuple
    follow_more: int


def number_words(df: DataFrame, text: str, folder: str, shards: int) -> tuple[int, int]:
    """Store every word's number and how often it occurs; returns all occurrences and words.

    Each shard numbers its words by falling frequency and the shards take turns, so frequent
    words of the corpus have small numbers without any sorting of the whole."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, _ in in_portions(texts_of(batches)):
            words, times = np.unique(words, return_counts=True)
            parts = [(shard, pack(np.diff(words[at], prepend=np.uint64(0)), times[at]))
                     for shard, at in by_shard(even_shard(words << np.uint64(64 - HASH_BITS), shards), shards)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*parts), (pa.int32(), pa.binary()))],
                                             names=["shard", "counts"])

    def store(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        steps, times = zip(*(unpack([block], 2) for block in rows["counts"]))
        (words,), (times,) = merged([np.concatenate([np.cumsum(s, dtype=np.uint64) for s in steps])], [np.concatenate(times)])
        numbers = np.empty(len(words), np.uint64)
        numbers[np.lexsort([words, -times.astype(np.int64)])] = np.arange(len(words)) * shards + key[0] + 1
        for kind, column in (("words", words), ("numbers", numbers), ("times", times)):
            write_array(folder, f"{kind}-{key[0]}", narrowed(column))
        return pd.DataFrame({"tokens": [int(times.sum())], "words": [len(words)]})

    found = (df.select(text).mapInArrow(count, "shard int, counts binary")
             .groupBy("shard").applyInPandas(store, "tokens long, words long"))
    return tuple(found.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("tokens", "words")]).first())


def look_up_words(folder: str, shards: int, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each of the sorted ``words``, and how often training texts have it."""
    numbers, times = np.full(len(words), UNKNOWN, np.uint64), np.zeros(len(words))
    for shard, part in by_shard(even_shard(words << np.uint64(64 - HASH_BITS), shards), shards):
        try:
            known = read_array(folder, f"words-{shard}")
        except FileNotFoundError:  # no training text has a word in this shard
            continue
        place = np.minimum(np.searchsorted(known, words[part].astype(known.dtype)), len(known) - 1)
        hit = known[place] == words[part]
        numbers[part][hit] = read_array(folder, f"numbers-{shard}")[place[hit]]
        times[part][hit] = read_array(folder, f"times-{shard}")[place[hit]]
    return numbers, times


def dealt(grams: list[np.ndarray], values: list[np.ndarray], shards: int) -> list[tuple[int, bytes]]:
    """The distinct grams with their summed ``values``, packed for each shard that has any."""
    keys, grams, values = merged_grams(grams, values, shards)
    return [(shard, pack_grams([g[at] for g in grams], [v[at] for v in values]))
            for shard, at in by_shard(keys >> np.uint64(HASH_BITS), shards)]


def store_grams(folder: str, shard: int, rows: pd.DataFrame, length: int, order: int, shards: int) -> pd.DataFrame:
    """Stores a shard's grams of ``length`` words with, in this order: their count, their count as
    the beginning of longer grams, and how many of those have a count of 1, 2, and more.
    The longest grams have their count only.  Returns what the shards of shorter grams get."""
    found = unpack(rows["counts"].to_list(), length + (1 if length == order else 5), narrow=True)
    keys, grams, values = merged_grams(found[:length], found[length:], shards)
    write_counts(folder, f"grams-{length}-{shard}", keys, values)
    n = values[0]
    del found, keys, values  # a shard's columns take most of a task's memory
    known = counts_of_counts(n)
    if length < order:
        known += np.sum(rows["known"].to_list(), axis=0).tolist()
    if length == 1:
        return pd.DataFrame({"known": [[int(n.sum()), int((n > 2).sum()), *known]]})
    seen = n > 0
    if not seen.any():  # one empty count carries on what is known
        seen[0] = True
    grams, n = [g[seen] for g in grams], n[seen]
    none = np.zeros(len(n), np.uint8)
    ends = dealt(grams[1:], [n > 0, none, none, none, none], shards)
    begins = dealt(grams[:-1], [none, n, n == 1, n == 2, n > 2], shards)
    to, blocks = zip(*ends, *begins)
    return pd.DataFrame({"shard": to, "counts": blocks, "known": [known] + [[0] * len(known)] * (len(to) - 1)})


def train(df: DataFrame, text: str, order: int = 2) -> WordModel:
    """Count all texts of ``df`` and store the model in the shared folder."""
    if order < 2:
        raise ValueError("a model needs an order of at least two")
    spark = df.sparkSession
    folder = fresh_dir(spark, "language-model")
    size = df.agg(F.sum(F.octet_length(text))).first()[0] or 0
    shards = min(max(4, -(-size // SHARD_BYTES)), 2 ** (64 - HASH_BITS))
    tokens, vocabulary = number_words(df, text, folder, shards)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, starts in in_portions(texts_of(batches)):
            words, at = np.unique(words, return_inverse=True)
            grams = grams_of(look_up_words(folder, shards, words)[0][at], starts, order)
            found = dealt(grams, [np.ones(len(at), np.uint8)], shards)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), (pa.int32(), pa.binary()))],
                                             names=["shard", "counts"])

    def store(length: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
        return lambda key, rows: store_grams(folder, key[0], rows, length, order, shards)

    counted = df.select(text).mapInArrow(count, "shard int, counts binary")
    for length in range(order, 0, -1):
        fields = "shard int, counts binary, known array<long>" if length > 1 else "known array<long>"
        counted = counted.groupBy("shard").applyInPandas(store(length), fields)
    size = 2 + 4 * order
    totals = counted.agg(*[F.coalesce(F.sum(F.col("known")[k]), F.lit(0)) for k in range(size)]).first()
    return WordModel(folder, order, shards, tokens, vocabulary, totals[0],
                     tuple(tuple(totals[k:k + 4]) for k in range(2, size, 4)), totals[1])


def look_up(model: WordModel, grams: list[np.ndarray], taken: np.ndarray | None = None) -> list[np.ndarray]:
    """The count of each gram, in any order, and with discounts ``taken`` what ``after`` tells of
    it; for unseen grams 0, and 1 and 1."""
    keys = gram_keys(grams, model.shards)
    order = np.argsort(keys)
    keys = keys[order]
    found = [np.zeros(len(keys))] + [np.ones(len(keys)) for _ in range(0 if taken is None else 2)]
    for shard, part in by_shard(keys >> np.uint64(HASH_BITS), model.shards):
        try:
            stored = read_counts(model.folder, f"grams-{len(grams)}-{shard}", keys[part], 1 if len(grams) == model.order else 5)
        except FileNotFoundError:  # no training text has a gram in this shard
            continue
        for column, numbers in zip(found, (stored[:, 0], *(() if taken is None else after(stored, taken)))):
            column[order[part]] = numbers
    return found


def after(stored: np.ndarray, taken: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the words after each stored gram: the sum of their counts, one at least, and the
    share of it that the discounts ``taken`` free."""
    total = np.maximum(stored[:, 1], 1)
    return total, np.where(stored[:, 1] > 0, stored[:, 2:] @ taken[1:] / total, 1.0)


SCORE_FIELDS = "n_tokens long, n_known long, base_score double, score double"


def score_texts(df: DataFrame, text: str, model: WordModel, keep: list[str] | None = None) -> DataFrame:
    """``df`` (or ``keep``) with each text's tokens, tokens known from training, and log10
    probabilities: ``score`` by the model, ``base_score`` by smoothed word frequencies."""

    def compute(texts: list[bytes]) -> list[list]:
        out, off = [], [discounts(list(n)) for n in model.gram_counts]
        n1, n2, *_ = model.gram_counts[0]
        spread = (off[0][1:] @ [n1, n2, model.follow_more]) / model.pairs if model.pairs else 1.0
        for words, starts in in_portions(texts):
            words, at = np.unique(words, return_inverse=True)
            words, times = look_up_words(model.folder, model.shards, words)
            base = np.log10((times + 0.5) / (model.tokens + 0.5 * (model.vocabulary + 1)))
            sums = [np.diff(np.r_[starts, len(at)]), np.add.reduceat((times > 0)[at].astype(np.int64), starts),
                    np.add.reduceat(base[at], starts)]
            follows, total, freed = look_up(model, [words], off[1])
            chance = ((follows - off[0][np.minimum(follows, 3).astype(int)]) / max(model.pairs, 1) + spread / (model.vocabulary + 1))[at]
            grams, known = grams_of(words[at], starts, model.order), [total[at], freed[at]]
            del at
            for length in range(2, model.order + 1):
                taken = off[length - 1]
                # What stands before a word is the shorter gram that ends there, or begin marks.
                total, freed = (np.roll(column, 1) for column in known)
                _, total[starts], freed[starts] = look_up(model, [np.full(1, BEGIN, np.uint64)] * (length - 1), taken)
                n, *known = look_up(model, grams[-length:], off[length] if length < model.order else None)
                chance = (n - taken[np.minimum(n, 3).astype(int)]) / total + freed * chance
            out.append([*sums, np.add.reduceat(np.log10(chance), starts)])
        return [np.concatenate(c) for c in zip(*out)] if out else [[], [], [], []]

    return with_computed(df, text, SCORE_FIELDS, compute, keep)
