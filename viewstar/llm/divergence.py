"""Quality rules: how far a text's make-up lies from that of known languages.

A text is described by two histograms: characters by class, and the common words
of the languages at hand.  Each is compared with every language's reference by
Jensen-Shannon distance (0 equal, 1 disjoint) and the nearest language counts.
References are means over all texts of a language, counted by Spark.  Texts too
short for a histogram to mean anything skip that comparison.

Null texts are empty; texts without a known language take part in no reference but
are judged like the others.  Without any reference (no languages) nothing is
rejected on divergence.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewstar.llm.columns import with_computed

#: The most frequent words of running text in each language.
COMMON_WORDS = {
    "en": "the of and a to in is that it was for on are as with be at by this from or an",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
    "fr": "de la le et les des en un du une que est pour qui dans par sur au avec plus",
    "es": "de la que el en y a los se del las un por con una su para es al lo",
}
_WORDS = sorted({w.encode() for words in COMMON_WORDS.values() for w in words.split()})
_WORD_AT = {w: i for i, w in enumerate(_WORDS)}

CHARACTER_CLASSES = {
    "lower": b"abcdefghijklmnopqrstuvwxyz", "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789", "stop": b".,;:'\"()-", "shout": b"!?", "symbol": b"#*$%&|<>=+@[]{}\\/^_~`",
    "beyond_ascii": bytes(range(0xC0, 0x100)),
}
_CLASS_OF_BYTE = np.array([[b in members for members in CHARACTER_CLASSES.values()]
                           for b in range(256)], dtype=np.float64)
_SYMBOLS = list(b"#*$%&|<>")
_SPACES = list(b" \t\n\x0b\x0c\r")
WINDOW = 8
N_BINS = len(CHARACTER_CLASSES) + len(_WORDS) + 1


@dataclass(frozen=True)
class Limits:
    """Largest sum of both distances that a clean text may have.

    A short text's histograms are rough, so the limit is ``distance + roughness /
    sqrt(words)``, and texts under ``min_words`` words are not compared at all.
    """

    distance: float = 0.35
    roughness: float = 1.8
    min_words: int = 20


def histograms(text: bytes, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Counts by character class, and of each common word (last: all other words)."""
    characters = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _CLASS_OF_BYTE
    other = len(_WORDS)
    found = [_WORD_AT.get(w.strip(b".,;:!?"), other) for w in text.lower().split()] if words else []
    return characters, np.bincount(np.array(found, np.int64), minlength=other + 1).astype(float)


def distances(counts: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance, base 2, of one histogram to each reference (both normalised)."""
    p = counts / max(counts.sum(), 1e-12)
    middle = (p + references) / 2

    def entropy(x: np.ndarray) -> np.ndarray:
        return -(x * np.log2(np.where(x > 0, x, 1))).sum(axis=-1)

    return np.sqrt(np.maximum(entropy(middle) - (entropy(p) + entropy(references)) / 2, 0))


def language_references(df: DataFrame, text: str, language: str) -> np.ndarray:
    """One row per language: its mean character and common-word shares over all its texts."""

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            shares = np.stack(batch["shares"].to_list()) if len(batch) else np.zeros((0, N_BINS))
            for lang, rows in batch.groupby("language").indices.items():
                yield pd.DataFrame({"language": lang, "at": np.arange(N_BINS),
                                    "total": shares[rows].sum(axis=0)})

    def shares_of(texts: list[bytes]) -> list[list]:
        out = []
        for t in texts:
            characters, common = histograms(t, t.split())
            out.append([*(characters / max(characters.sum(), 1)), *(common / max(common.sum(), 1))])
        return [out]

    known = df.select(F.col(text).alias("text"), F.col(language).alias("language")).where(
        F.col("language").isin(*COMMON_WORDS))
    totals = (with_computed(known, "text", "shares array<double>", shares_of, keep=["language"])
              .mapInPandas(sums, "language string, at long, total double")
              .groupBy("language", "at").agg(F.sum("total").alias("total")).collect())
    found = {row["language"]: np.zeros(N_BINS) for row in totals}
    for row in totals:
        found[row["language"]][row["at"]] = row["total"]
    return np.array([found[k] for k in sorted(found)]).reshape(-1, N_BINS)


def near_a_language(text: bytes, words: list[bytes], references: np.ndarray, limits: Limits) -> bool:
    """False for a text long enough to judge that is far from every reference."""
    if not len(references) or len(words) < limits.min_words:
        return True
    k = len(CHARACTER_CLASSES)
    total = sum(distances(counts, part / np.maximum(part.sum(axis=1, keepdims=True), 1e-12))
                for counts, part in zip(histograms(text, words), (references[:, :k], references[:, k:])))
    return bool(total.min() <= limits.distance + limits.roughness / math.sqrt(len(words)))


def repeated_words(words: list[bytes]) -> int:
    """Words covered by windows of eight words that occur at least twice in the text."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    ids = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    window = np.zeros(n, np.uint64)
    for k in range(WINDOW):
        window = window * np.uint64(0x9E3779B97F4A7C15) + ids[k:k + n]
        window ^= window >> np.uint64(29)
    order = np.argsort(window, kind="stable")
    equal = window[order][1:] == window[order][:-1]
    if not equal.any():
        return 0
    twice = np.zeros(n, bool)
    twice[order[1:][equal]] = True
    twice[order[:-1][equal]] = True
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(twice)
    edges[starts] += 1
    edges[starts + WINDOW] -= 1
    return int((np.cumsum(edges[:-1]) > 0).sum())


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def judge(text: bytes, references: np.ndarray, limits: Limits) -> tuple:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept."""
    words = text.split()
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    characters = len(text) - int(counts[0x80:0xC0].sum()) - int(counts[_SPACES].sum())
    repeated = repeated_words(words)
    failed = len(words) < 20 or 100 * repeated > 30 * len(words)
    kept = not failed and near_a_language(text, words, references, limits)
    return (len(words), characters, int(counts[_SYMBOLS].sum()), repeated_lines(text), repeated,
            failed, kept)


RULE_FIELDS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, "
               "n_repeat_words long, base_failed boolean, kept boolean")


def apply_rules(df: DataFrame, text: str, references: np.ndarray, limits: Limits | None = None,
                keep: list[str] | None = None) -> DataFrame:
    """``df`` (or ``keep``) with each text's counts, base verdict and final verdict."""
    limits = limits or Limits()

    def compute(texts: list[bytes]) -> list[list]:
        rows = [judge(t, references, limits) for t in texts]
        return [list(c) for c in zip(*rows)] if rows else [[] for _ in range(7)]

    return with_computed(df, text, RULE_FIELDS, compute, keep)
