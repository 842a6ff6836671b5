"""The word model against a dictionary version, and texts of odd shapes."""

import math
import os
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pandas as pd

from viewstar.llm import kneser_ney as kn

TRAINING = ["the cat sat on the mat", "The cat ate", "a dog sat on a log", "the cat sat", None, "", "the end of the log",
            "on the mat the dog sat", "a cat and a dog", "the dog and the cat sat on the log"]
ASKED = [(1, "the cat sat on the log"), (2, "an unseen bird"), (3, None), (4, " \n\t "), (5, "THE Cat\u00a0x")]


def by_hand(text):
    pairs, words = Counter(), Counter()
    for t in TRAINING:
        tokens = [*(t or "").lower().split(), "</s>"]
        words.update(tokens)
        pairs.update(zip(["<s>", *tokens], tokens))
    heads, follows = defaultdict(list), Counter(w for _, w in pairs)
    for (v, _), n in pairs.items():
        heads[v].append(n)

    def off(counts):
        return kn.discounts([sum(c == k for c in counts) for k in range(1, 5)])

    d2, d1, v = off(pairs.values()), off(follows.values()), len(words)
    spread = sum(d1[min(c, 3)] for c in follows.values()) / len(pairs)
    tokens, score, base = [*text.split(), "</s>"], 0.0, 0.0
    for before, w in zip(["<s>", *tokens], tokens):
        lower = (follows[w] - d1[min(follows[w], 3)]) / len(pairs) + spread / (v + 1)
        seen, n = heads.get(before), pairs[before, w]
        score += math.log10(lower if not seen else (n - d2[min(n, 3)]) / sum(seen)
                            + sum(d2[min(c, 3)] for c in seen) / sum(seen) * lower)
        base += math.log10((words[w] + 0.5) / (sum(words.values()) + 0.5 * (v + 1)))
    return score, base


def test_scores_match_a_dictionary_model(spark):
    model = kn.train(spark.createDataFrame([(t,) for t in TRAINING], "text string"), "text")
    asked = spark.createDataFrame([(i, t, 0.5) for i, t in ASKED], "id long, text string, SCORE double")
    found = {r["id"]: r for r in kn.score_texts(asked, "text", model).collect()}
    for ident, text in ASKED[:4]:
        score, base = by_hand(text or "")
        assert math.isclose(found[ident]["score"], score, rel_tol=1e-9)
        assert math.isclose(found[ident]["base_score"], base, rel_tol=1e-9)
    assert found[5]["n_tokens"] == 3  # a no-break space is part of a word
    assert found[3]["n_tokens"] == found[4]["n_tokens"] == 1
    assert (found[2]["n_tokens"], found[2]["n_known"]) == (4, 1)


def grams_by_hand(text, order):
    """log10 probability by a model of any order, straight from its definition."""
    counts = {order: Counter()}
    for t in TRAINING:
        tokens = [*["<s>"] * (order - 1), *(t or "").lower().split(), "</s>"]
        counts[order].update(tuple(tokens[i:i + order]) for i in range(len(tokens) - order + 1))
    for k in range(order - 1, 0, -1):
        counts[k] = Counter(gram[1:] for gram in counts[k + 1])
    off = {k: kn.discounts([sum(n == m for n in c.values()) for m in range(1, 5)]) for k, c in counts.items()}

    def chance(gram):
        k = len(gram)
        if not k:
            return 1 / (len(counts[1]) + 1)
        after = [n for g, n in counts[k].items() if g[:-1] == gram[:-1]]
        if not after:
            return chance(gram[1:])
        n = counts[k][gram]
        return (n - off[k][min(n, 3)] + sum(off[k][min(m, 3)] for m in after) * chance(gram[1:])) / sum(after)

    tokens = [*["<s>"] * (order - 1), *text.split(), "</s>"]
    return sum(math.log10(chance(tuple(tokens[i:i + order]))) for i in range(len(tokens) - order + 1))


def test_longer_grams_match_their_definition(spark):
    training = spark.createDataFrame([(t,) for t in TRAINING], "text string")
    asked = spark.createDataFrame(ASKED[:4], "id long, text string")
    for order in (3, 4):
        found = {r["id"]: r["score"] for r in kn.score_texts(asked, "text", kn.train(training, "text", order)).collect()}
        for ident, text in ASKED[:4]:
            assert math.isclose(found[ident], grams_by_hand(text or "", order), rel_tol=1e-9)


def test_without_training_texts_words_are_equally_likely(spark):
    empty = spark.createDataFrame([], "text string")
    model = kn.train(empty, "text")
    row = kn.score_texts(spark.createDataFrame([("a b",)], "text string"), "text", model).first()
    assert row["n_known"] == 0 and row["score"] == 0.0


def test_stored_counts_take_six_bytes_a_key_and_one_a_number(tmp_path):
    rng = np.random.default_rng(5)
    shard = np.uint64(3 << 48)
    # Some keys differ in their last 16 bits only.
    keys = np.unique(np.r_[rng.integers(0, 2 ** 48, 20_000, np.uint64), np.arange(7 << 16, (7 << 16) + 50, 2, np.uint64)]) | shard
    values = [rng.integers(0, 200, len(keys), np.uint64) for _ in range(2)]
    values[1][[5, 900]] = 255, 10 ** 12
    kn.write_counts(str(tmp_path), "grams", keys, values)
    assert os.path.getsize(tmp_path / "grams.npy") < 8 * len(keys) + 500
    asked = np.sort(np.r_[keys, keys + np.uint64(1)])
    stored = dict(zip(keys.tolist(), zip(*(v.tolist() for v in values))))
    assert [tuple(row) for row in kn.read_counts(str(tmp_path), "grams", asked, 2)] == [stored.get(k, (0, 0)) for k in asked.tolist()]


def test_a_shard_is_merged_in_little_memory(tmp_path):
    rng = np.random.default_rng(6)
    n = 300_000
    grams = [rng.integers(1, 2 ** 20, n).astype(np.uint64) for _ in range(3)]
    # One gram comes from three tasks, each of which has it 200 times.
    often = [np.full(1, w, np.uint64) for w in (7, 8, 9)]
    blocks = [kn.pack_grams(grams, [np.ones(n, np.uint64)]), *[kn.pack_grams(often, [np.full(1, 200, np.uint64)])] * 3]
    tracemalloc.start()
    try:
        sent = kn.store_grams(str(tmp_path), 0, pd.DataFrame({"counts": blocks}), 3, 3, 1)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 150 * n
    assert kn.read_counts(str(tmp_path), "grams-3-0", kn.gram_keys(often, 1), 1).tolist() == [[600]]
    kn.store_grams(str(tmp_path), 0, sent, 2, 3, 1)
    assert kn.read_counts(str(tmp_path), "grams-2-0", kn.gram_keys(often[:2], 1), 5).tolist() == [[0, 600, 0, 0, 1]]
    assert kn.read_counts(str(tmp_path), "grams-2-0", kn.gram_keys(often[1:], 1), 5).tolist() == [[1, 0, 0, 0, 0]]
