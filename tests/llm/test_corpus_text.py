"""Phrases, aligned tokens and repeated passages against plain Python over small tables."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from viewstar.llm import alignment, phrases, repeats

WORDS = "the of and ship port sea to in river boat wind sail rope deck a crew".split()


def made_texts(n, seed):
    rng = random.Random(seed)
    weights = [1 / (k + 1) for k in range(len(WORDS))]
    return ["".join(w + rng.choice([" ", " ", " ", "\t", ", ", ". ", "\n", "; "]) for w in rng.choices(WORDS, weights, k=rng.randint(5, 80)))
            for _ in range(n)]


def phrases_by_hand(rows, least, top):
    total, seen = Counter(), defaultdict(Counter)
    for lang, text in rows:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            seen[lang or "und"].update(tuple(words[a:a + k]) for k in (1, 2, 3) for a in range(len(words) - k + 1))
    out = set()
    for lang, count in seen.items():
        found = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = {s for p, a in found.items() if len(p) == 3 for s in (p[:2], p[1:]) if 100 * a >= 50 * found[s]}
        scored = []
        for p in found.keys() - inside:
            score, _, left, right = min((10 ** 6 * found[p] ** 2 // (count[p[:k]] * count[p[k:]]), k, count[p[:k]], count[p[k:]])
                                        for k in range(1, len(p)))
            scored.append((-score, -found[p], " ".join(p).encode(), left, right))
        out |= {(lang, rank, p.decode(), -a, left, right, total[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], start=1)}
    return out


def test_phrases_match_plain_counting(spark):
    rows = [(lang, t) for lang, seed in (("en", 1), ("de", 2), (None, 3)) for t in made_texts(120, seed)]
    rows += [("en", None), ("en", ""), ("xx", "!?"), ("en", "The SEA the SeaÄ x" * 40), rows[0], rows[0]]
    df = spark.createDataFrame([(*r, 1.5) for r in rows], "lang string, text string, score double").repartition(5)
    found = phrases.top_phrases(df, "text", "lang", top=50)
    assert {tuple(r) for r in found.collect()} == phrases_by_hand(rows, 10, 50)
    assert phrases.top_phrases(df.limit(0), "text", "lang").count() == 0


def test_phrases_are_the_same_in_many_tiles_and_steps(spark, monkeypatch):
    rng = np.random.default_rng(5)
    text = (rng.zipf(1.3, 30_000) % 300 + 1).astype(np.int64)
    text[rng.integers(0, len(text), 900)] = 0
    ids = [{"at": k, "id": k} for k in range(1, 301)]
    streams = spark.createDataFrame([("en", bytearray(part.astype(np.uint32).tobytes()), ids) for part in np.array_split(text, 12)],
                                    "lang string, stream binary, ids array<struct<at: int, id: long>>").repartition(12)
    want = Counter()
    for part in np.array_split(text.tolist(), 12):
        for k in (2, 3, 4):
            want.update(tuple(int(w) for w in part[a:a + k]) for a in range(len(part) - k + 1) if all(part[a:a + k]))
    want = {p: n for p, n in want.items() if n >= 5}
    for split, fan, size in ((32, 256, 1 << 22), (2, 3, 500)):
        monkeypatch.setattr(phrases, "SPLIT", split)
        monkeypatch.setattr(phrases, "FAN", fan)
        found = phrases.frequent_phrases(streams, len(text), 4, 5, tile_words=size).collect()
        assert {tuple(r["ids"]): r["times"] for r in found} == want and len(found) == len(want)


def test_dense_and_sparse_pairs_rank_alike():
    rng = np.random.default_rng(2)
    left, right = rng.integers(0, 300, (2, 200_000))
    left[::3] += 5000
    weights = np.where(np.arange(len(left)) == 7, 1 << 60, 1)
    rank, entry, sums = phrases.pair_ranks(left, right, weights, 3)
    want = Counter()
    for a, b, w in zip(left.tolist(), right.tolist(), weights.tolist()):
        want[a, b] += w
    assert {(int(left[e]), int(right[e])): int(s) for e, s in zip(entry, sums)} == {p: n for p, n in want.items() if n >= 3}
    assert (np.diff(sums) <= 0).all()
    assert all((left[entry[r]], right[entry[r]]) == (a, b) for r, a, b in zip(rank, left, right) if r >= 0)


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("no tokenizers")
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def test_alignment_matches_a_walk_over_both_token_lists(spark, tokenizers):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizers[0])
    plain.encode_special_tokens = True
    a, b = (make(open(path, "rb").read()) for make, path in zip((alignment.byte_level_side, alignment.piece_side), tokenizers))
    texts = [*made_texts(40, 9), None, "", " ", "a▁b", "<s> <|endoftext|> </s>", "naïve 你好 \U0001f600‍ x\x00y",
             "x" * 5000, "unbelievable", "unbelievable"]
    rows, count = [], Counter()
    for k, text in enumerate(texts):
        ids = [plain.encode(" " + text, add_special_tokens=False).ids, b.encode([text])[0]] if text and "▁" not in text else [[], []]
        ends = [np.cumsum([len(side.tokens[i]) for i in own]).tolist() for side, own in zip((a, b), ids)]
        cuts = sorted(set(ends[0]) & set(ends[1]))
        groups = ["|".join(",".join(str(i) for i, e in zip(own, end) if low < e <= high) for own, end in zip(ids, ends))
                  for low, high in zip([0, *cuts], cuts)]
        links = [(ids[0][ends[0].index(c)], ids[1][ends[1].index(c)]) for c in cuts]
        count.update(links)
        rows.append((k, len(ids[0]), len(ids[1]), links, hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""))
    most = defaultdict(int)
    for (_, i), n in count.items():
        most[i] = max(most[i], n)
    want = {(k, na, nb, len(links), len(links), sum(count[p] == most[p[1]] for p in links), sum(count[p] for p in links), digest)
            for k, na, nb, links, digest in rows}
    df = spark.createDataFrame([(k, t, 5) for k, t in enumerate(texts)], "doc_id long, text string, n_a int").repartition(3)
    found = alignment.aligned_tokens(df, "text", *tokenizers)
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert {tuple(r) for r in found.select(names).collect()} == want
    assert alignment.aligned_tokens(df.limit(0), "text", *tokenizers).count() == 0


def repeats_by_hand(rows, length):
    """(n_bytes, removed spans, kept) of every row, in order."""
    seen, out = set(), []
    for text in rows:
        gone = bytearray(len(text))
        for p in range(len(text) - length + 1):
            if text[p:p + length] in seen:
                gone[p:p + length] = b"\1" * length
            seen.add(text[p:p + length])
        out.append((len(text), [(m.start(), m.end()) for m in re.finditer(b"\1+", gone)], bytes(c for c, g in zip(text, gone) if not g)))
    return out


@pytest.mark.parametrize("length", [32, 100, 133])
def test_repeats_match_plain_search(spark, monkeypatch, length):
    rng = random.Random(4)
    passages = ["".join(rng.choices("abcde é", k=k)) for k in (99, 100, 101, 150, 400, 3000)]
    texts = ["".join(rng.choice(passages) if rng.random() < 0.5 else "".join(rng.choices("xyz ", k=rng.randint(1, 200)))
                     for _ in range(rng.randint(1, 6))) for _ in range(80)]
    texts += [texts[3], texts[3], "", None, "a" * 500, "ab" * 300, "a" * 99, "a" * 100, passages[-1] * 3]
    monkeypatch.setattr(repeats, "SLICE", 1 << 10)
    monkeypatch.setattr(repeats, "STRETCHES_AT_ONCE", 200)
    df = spark.createDataFrame([(k, t, "p") for k, t in enumerate(texts)], "doc_id long, text string, part string")
    found = repeats.without_repeats(df.orderBy(F.rand(3)).repartition(4), "doc_id", "text", length).orderBy("doc_id").collect()
    assert [(r["n_bytes"], [tuple(s) for s in r["removed"]], bytes(r["kept"])) for r in found] == \
        repeats_by_hand([(t or "").encode() for t in texts], length)


def test_repeats_with_missing_and_equal_ids(spark):
    text = "".join(random.Random(1).choices("abcdefgh ", k=300))
    rows = [(None, text), (5, text), (5, text), (7, None), (-3, text[50:])]
    found = repeats.without_repeats(spark.createDataFrame(rows, "id long, text string"), "id", "text").collect()
    left = Counter((r["id"], len(r["kept"])) for r in found)
    assert left == Counter({(-3, 250): 1, (5, 0): 1, (5, 149): 0, (7, 0): 1, (None, 0): 1}) + Counter({(5, 50): 1})
    assert repeats.without_repeats(spark.createDataFrame([], "id long, text string"), "id", "text").count() == 0


def test_suffixes_are_sorted_and_grouped():
    rng = np.random.default_rng(8)
    data = bytes(rng.integers(97, 99, 200).astype(np.uint8)) * 4 + b"a" * 300 + bytes(rng.integers(97, 99, 500).astype(np.uint8))
    starts = rng.permutation(len(data) - 100)
    order, group = repeats.sorted_suffixes(data, starts, 100)
    strings = [data[s:s + 100] for s in starts[order]]
    assert strings == sorted(strings)
    assert [a == b for a, b in zip(strings, strings[1:])] == (group[1:] == group[:-1]).tolist()
