"""Fingerprints, classifier, rules, mixing, shards and packing on small tables."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from viewstar.llm import discriminant, divergence, mixing, packing, shards, simhash

DOCS = "doc_id long, text string, source string, score double, _size int"
WORDS = [a + b for a in ("ka", "mo", "ti", "re", "su", "lo") for b in ("n", "ra", "ment", "s", "vi", "do")]


def made_texts(n, seed=3, words=60):
    rng = random.Random(seed)
    return [" ".join(rng.choices(WORDS, k=rng.randint(words // 2, words * 2))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    texts = made_texts(60)
    texts += [texts[0], texts[1] + " extra", None, "", "  ", None, "one", "x " * 30_000]
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", 0.1, i) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5], (None, "an id is missing", "s1", None, None)], DOCS).cache()


def by_hand_print(text):
    words = (text or "").lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(max(len(words) - 3, 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(docs):
    rows = [(r["doc_id"], by_hand_print(r["text"])) for r in docs.collect()]
    group = list(range(len(rows)))
    for i, (_, a) in enumerate(rows):
        for j, (_, b) in enumerate(rows[:i]):
            if (a ^ b).bit_count() <= 4:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = defaultdict(lambda: None)
    for g, (ident, _) in zip(group, rows):
        if ident is not None:
            least[g] = ident if least[g] is None else min(least[g], ident)
    want = Counter((i, p, least[g]) for g, (i, p) in zip(group, rows))
    found = simhash.near_duplicate_groups(docs, "doc_id", "text").collect()
    assert Counter((r["doc_id"], r["fingerprint"] % 2 ** 64, r["component_id"]) for r in found) == want
    assert simhash.drop_near_copies(docs, "doc_id", "text").count() == len(set(group))


def test_large_buckets_are_split_without_losing_links(spark):
    rng = np.random.default_rng(1)
    centre = int(rng.integers(1 << 62))
    near = {centre ^ (1 << int(a)) ^ (1 << int(b)) for a, b in rng.integers(0, 62, (150, 2))}
    prints = spark.createDataFrame([(int(p),) for p in near | {int(x) for x in rng.integers(0, 1 << 62, 100)}], "fingerprint long")
    links = simhash.fingerprint_links(prints, 4, bucket_rows=100).collect()
    linked = {r["a"] for r in links} | {r["b"] for r in links}
    assert near <= linked and all((r["a"] ^ r["b"]).bit_count() <= 4 * 200 for r in links)


def test_mix_meets_targets_and_repeats(spark, docs):
    mix = mixing.mix_sources(docs, "doc_id", "source", mixing.word_count("text"), mixing.repeating_weights((1, 2, 3)))
    rows = mix.collect()
    assert len(rows) == docs.count() and sorted(map(str, rows)) == sorted(map(str, mix.collect()))
    taken, target, largest = Counter(), {}, Counter()
    for r in rows:
        assert 0 <= r["copies"] <= 3
        taken[r["source"]] += r["copies"] * r["size"]
        target[r["source"]] = r["target"]
        largest[r["source"]] = max(largest[r["source"]], r["size"])
        assert r["target"] <= 3 * r["source_size"] + 1e-6
    assert abs(sum(target.values()) - sum(r["size"] for r in rows)) < 1e-6 * sum(r["size"] for r in rows)
    for source, want in target.items():
        assert abs(taken[source] - want) <= largest[source]
    assert mixing.mix_sources(docs.limit(0), "doc_id", "source", mixing.word_count("text"), mixing.repeating_weights()).count() == 0


def test_repeated_rows_and_null_ids_meet_their_targets(spark):
    # Made-up rows: many of one size without an id, and one id many times over.
    rows = [(None if k % 3 else 5, "abc"[k % 3], "word " * 10) for k in range(900)]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(5)
    mix = mixing.mix_sources(table, "doc_id", "source", mixing.word_count("text"), mixing.repeating_weights((1, 2, 3)))
    taken = {r["source"]: r["taken"] for r in mix.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken")).collect()}
    assert all(abs(taken[s] - want) <= 10 for s, want in {"a": 1500, "b": 3000, "c": 4500}.items())
    again = mixing.mix_sources(table.repartition(2), "doc_id", "source", mixing.word_count("text"), mixing.repeating_weights((1, 2, 3)))
    assert Counter(map(str, mix.collect())) == Counter(map(str, again.collect()))
    assert mixing.mixed_texts(table, "doc_id", "source", "text", mixing.repeating_weights()).count() == 900


def test_mixed_texts_keep_columns_and_repeats(docs):
    taken = mixing.mix_sources(docs, "doc_id", "source", mixing.word_count("text"), mixing.repeating_weights())
    mixed = mixing.mixed_texts(docs, "doc_id", "source", "text", mixing.repeating_weights())
    assert mixed.columns == docs.columns and mixed.count() == taken.agg(F.sum("copies")).first()[0]


def test_capped_targets_share_the_excess(spark):
    sources = spark.createDataFrame([("a", 10, 1.0), ("b", 1000, 1.0), ("c", 190, 2.0)], "source string, source_size long, weight double")
    found = {r["source"]: r["target"] for r in mixing.source_targets(sources, 3).collect()}
    assert found == pytest.approx({"a": 30, "b": 600, "c": 570})


def test_shards_are_balanced_and_keep_equal_texts(docs):
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8
    many = docs.where("doc_id < 60 OR doc_id IS NULL")
    rows = shards.balanced_shards(many, 5, F.coalesce("text", F.lit("")), size, ["doc_id", "text"]).collect()
    fill, slots, homes = Counter(), defaultdict(list), defaultdict(set)
    for r in rows:
        fill[r["shard"]] += len((r["text"] or "").encode()) + 8
        slots[r["shard"]].append(r["slot"])
        homes[r["text"]].add(r["shard"])
    assert len(rows) == many.count() and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(fill.values()) < 1.2 * sum(fill.values()) / 5 and all(len(h) == 1 for h in homes.values())
    assert shards.balanced_shards(docs.limit(0), 5, F.col("text"), size, ["doc_id"]).count() == 0


def test_capacity_is_the_smallest_feasible(spark):
    rng = random.Random(4)
    sizes = [rng.randint(1, 60) for _ in range(40)]
    bounds = shards.slice_bounds(spark.createDataFrame(list(enumerate(sizes)), "slice long, size long"), 6)
    parts = [sum(sizes[a:b]) for a, b in zip([0, *bounds], [*bounds, len(sizes)])]

    def needed(capacity):
        used, fill = 1, 0
        for s in sizes:
            used, fill = (used + 1, s) if fill + s > capacity else (used, fill + s)
        return used

    assert max(parts) == next(c for c in range(max(sizes), sum(sizes)) if needed(c) <= 6)


def test_classifier_on_held_out_texts(spark):
    clean = [(i, t, 1) for i, t in enumerate(made_texts(80, 5))]
    junk = [(i, " ".join(w.upper() + "!!" for w in t.split()), 0) for i, t in enumerate(made_texts(80, 6))]
    rows = spark.createDataFrame([*clean, *junk, (900, None, 1), (901, "x", None)], "id long, text string, label int")
    model = discriminant.fit_discriminant(rows.where("id < 60 OR id > 800"), "text", "label")
    found = discriminant.score_texts(rows.where("id >= 60"), "text", model).collect()
    assert all((r["score"] >= 0.3) == (r["label"] == 1) for r in found if r["id"] < 900)
    assert all(0 <= r["score"] <= 1 for r in found)
    nothing = discriminant.fit_discriminant(rows.limit(0), "text", "label")
    assert discriminant.score_texts(rows.limit(1), "text", nothing).first()["score"] == pytest.approx(0.5)


def test_rule_counts():
    words = [f"w{i}" for i in range(40)]
    text = " ".join(words) + "\n" + " ".join(words[:9]) + "\n\n \nabc #$\nabc #$\né x"
    n_words, characters, symbols, lines, repeated, failed, kept = divergence.judge(text.encode(), np.zeros((0, divergence.N_BINS)), divergence.Limits())
    assert n_words == len(text.encode().split()) and symbols == 4 and lines == 1 and repeated == 18
    assert characters == sum(len(w.decode()) for w in text.encode().split())
    assert (failed, kept) == (100 * 18 > 30 * n_words, not failed)
    assert divergence.judge(b"", np.zeros((0, divergence.N_BINS)), divergence.Limits())[-2:] == (True, False)


def test_rules_reject_text_unlike_its_language(spark):
    prose = "the cat and the dog of a man in that house is on it for as with be at by this from or an old {}"
    rows = [(i, " ".join(prose.format(w) for w in WORDS[i:i + 4]), "en") for i in range(20)]
    odd = [(100, " | ".join(made_texts(1, 8, 200)[0].split()), "en"), (101, None, None)]
    table = spark.createDataFrame([*rows, *odd], "id long, text string, lang string")
    references = divergence.language_references(table.where("id < 20"), "text", "lang")
    found = {r["id"]: r for r in divergence.apply_rules(table, "text", references).collect()}
    assert not found[100]["base_failed"] and not found[100]["kept"] and not found[101]["kept"]


def test_packing_round_trip(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.token_pieces(docs, "text", path, 256, keep=["doc_id"])
    rows = packing.pack(pieces, "length", 256).collect()
    tokenizer = Tokenizer.from_file(path)
    lengths = Counter()
    places = defaultdict(list)
    for r in rows:
        lengths[r["doc_id"]] += r["length"]
        places[r["sequence_id"]].append((r["offset"], r["length"]))
        assert r["length"] == 256 or r["piece"] == 0
    for r in docs.where("doc_id != 5").collect():
        assert lengths[r["doc_id"]] == len(tokenizer.encode(r["text"] or "", add_special_tokens=False).ids) + 1
    for held in places.values():
        held.sort()
        assert [o for o, _ in held] == np.cumsum([0, *(n for _, n in held)])[:-1].tolist() and sum(n for _, n in held) <= 256
    sizes = sorted((r["length"] for r in rows), reverse=True)
    free = []
    packing.best_fit(list(range(len(sizes))), sizes, np.empty(len(sizes), int), free, 256)
    assert len(places) <= len(free)


def test_crossover_keeps_every_piece():
    rng = np.random.default_rng(2)
    lengths = np.sort(rng.integers(200, 700, 300))[::-1]
    parents = [packing.evolve(lengths, [], 1000, [k], children=0) for k in (1, 2)]
    child = packing.crossover(*parents, lengths, 1000, rng)
    assert np.bincount(child, weights=lengths).max() <= 1000 and (np.bincount(child) > 0).all()


def test_ids_equal_those_of_the_tokenizer():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, "rb") as file:
        encode = packing.byte_encoder(file.read())
    plain = Tokenizer.from_file(path)
    for text in (*made_texts(20), "x <|endoftext|> y", "<|endoftext|><|endoftext|>\n", "naïve 你好  \U0001f600\x00", ""):
        assert encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids
