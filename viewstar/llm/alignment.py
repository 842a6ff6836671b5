"""Aligning the tokens of two tokenizers over the same texts.

Tokens are laid out by the bytes they cover.  A batch of texts is one stream of bytes in
which ``merge_asof``, keyed by text, finds for the start of each token the token of the
other side that covers it.  Both directions together give every pair of tokens that
overlap.  Where both tokens of a pair end at the same byte, they are linked, and the text
is cut into groups.

How often a pair of token ids is linked is counted over the whole table.  The ending of one
linked token is the other token, so there are no more such pairs than the two vocabularies
have endings of tokens: some hundred thousand.  That is why their counts can be sent to
every task.  Texts are read and encoded once; what they link is kept in a table until the
counts are known.

Null and empty texts have no tokens, nor have texts that a side does not give back byte by
byte, such as one that holds a mark the piece model uses for a space.  Repeated rows count
one by one.  Columns of the caller that are named like the new ones are replaced.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewstar.llm.columns import saved, with_computed
from viewstar.llm.packing import byte_encoder, token_bytes

SPACE_MARK = "▁"
FIELDS = ("n_a long, n_b long, n_groups long, n_links long, n_overlaps long, groups_sha256 string, "
          "pairs array<bigint>, times array<int>")
TEXTS_AT_ONCE = 1 << 21


@dataclass
class Side:
    """One tokenizer: ids of texts, and the bytes that each id stands for."""

    encode: Callable[[list[str]], list]
    tokens: list[bytes]

    def __post_init__(self):
        self.sizes = np.array([len(t) for t in self.tokens], np.int64)
        self.before = {sep: np.array([f"{i}{sep}" for i in range(len(self.tokens))], object) for sep in ",|;"}


def byte_level_side(vocabulary: bytes) -> Side:
    """A byte-level BPE tokenizer file, of which special tokens are ordinary text.  Texts
    are encoded with a space before them."""
    encode, found = byte_encoder(vocabulary, special=False), token_bytes(json.loads(vocabulary))
    return Side(lambda texts: [encode(" " + t) for t in texts], [found.get(i, b"") for i in range(max(found) + 1)])


def piece_side(model: bytes) -> Side:
    """A piece model, which puts a space before texts itself."""
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_proto=model)
    tokens = [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i)
              else pieces.id_to_piece(i).replace(SPACE_MARK, " ").encode() for i in range(len(pieces))]
    return Side(lambda texts: pieces.encode(texts, num_threads=1), tokens)


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of tokens that share bytes, given (text, start) of both sides in order."""
    a, b = a.assign(at_a=np.arange(len(a))), b.assign(at_b=np.arange(len(b)))
    of_a = pd.merge_asof(a, b, on="start", by="text")
    of_b = pd.merge_asof(b, a, on="start", by="text")
    # Tokens that start together were found from both sides.
    new = a["start"].to_numpy()[of_b["at_a"]] != b["start"].to_numpy()
    return np.r_[of_a["at_a"], of_b["at_a"][new]], np.r_[of_a["at_b"], of_b["at_b"][new]]


def align(texts: list[bytes], a: Side, b: Side) -> list[list]:
    """The columns of ``FIELDS`` for some texts."""
    out = [[0] * len(texts) for _ in range(5)] + [[""] * len(texts)] + [[[] for _ in texts] for _ in range(2)]
    full = [k for k, text in enumerate(texts) if text]
    plain = [texts[k].decode("utf-8", "replace") for k in full]
    # Bytes say the same as text only if they are valid; a byte-level tokenizer then gives them all back.
    ids = {k: [np.asarray(i, np.int64) for i in both] for k, t, *both in zip(full, plain, a.encode(plain), b.encode(plain))
           if t.encode() == texts[k] and b"".join(map(b.tokens.__getitem__, both[1])) == b" " + texts[k]}
    if not ids:
        return out
    frames, ends = [], []
    for side, own in zip((a, b), zip(*ids.values())):
        joined = np.concatenate(own)
        end = np.cumsum(side.sizes[joined])
        ends.append(end)
        frames.append(pd.DataFrame({"text": np.repeat(np.arange(len(own)), [len(i) for i in own]),
                                    "start": end - side.sizes[joined], "id": joined}))
    at_a, at_b = overlaps(*(f[["text", "start"]] for f in frames))
    linked = ends[0][at_a] == ends[1][at_b]
    last_a, last_b = np.sort(at_a[linked]), np.sort(at_b[linked])
    # Write the groups: the ids of a, those of b, and what follows each.
    (text_a, _, id_a), (text_b, _, id_b) = (f.to_numpy().T for f in frames)
    words_a, words_b = a.before[","][id_a], b.before[","][id_b]
    words_a[last_a], words_b[last_b] = a.before["|"][id_a[last_a]], b.before[";"][id_b[last_b]]
    group = np.r_[np.searchsorted(last_a, np.arange(len(id_a))) * 2, np.searchsorted(last_b, np.arange(len(id_b))) * 2 + 1]
    written = np.concatenate([words_a, words_b])[np.argsort(group, kind="stable")]
    cut_a, cut_b, cut_l = (np.searchsorted(of, np.arange(len(ids) + 1)) for of in (text_a, text_b, text_a[last_a]))
    shared = np.bincount(text_a[at_a], minlength=len(ids))
    pair = id_a[last_a] << 32 | id_b[last_b]
    for k, at in enumerate(ids):
        words = written[cut_a[k] + cut_b[k]:cut_a[k + 1] + cut_b[k + 1]].tolist()
        pairs, times = np.unique(pair[cut_l[k]:cut_l[k + 1]], return_counts=True)
        links = int(cut_l[k + 1] - cut_l[k])
        row = [len(ids[at][0]), len(ids[at][1]), links, links, int(shared[k]),
               hashlib.sha256("".join(words)[:-1].encode()).hexdigest(), pairs, times]
        for column, value in zip(out, row):
            column[at] = value
    return out


def in_portions(texts: list[bytes], compute: Callable[[list[bytes]], list[list]]) -> list[list]:
    """``compute`` over runs of whole texts, so that memory does not follow the batch."""
    found, held, size = [], [], 0
    for k, text in enumerate(texts, start=1):
        held.append(text)
        size += len(text)
        if size >= TEXTS_AT_ONCE or k == len(texts):
            found.append(compute(held))
            held, size = [], 0
    return [[v for part in column for v in part] for column in zip(*found)] if found else [[] for _ in FIELDS.split(", ")]


def aligned_tokens(df: DataFrame, text: str, byte_level: str, piece_model: str, keep: list[str] | None = None) -> DataFrame:
    """``keep`` and, for every text, its tokens, groups and links on both sides, ``groups_sha256``
    of the written groups, ``n_best`` and ``count_sum``.

    A link counts as best if no other id is linked more often with its id of the piece model;
    ``count_sum`` adds up how often the text's linked pairs are linked in the table.  The two
    tokenizer files lie on the machine that runs this function; tasks get their content.
    """
    context, contents = df.sparkSession.sparkContext, []
    for path in (byte_level, piece_model):
        with open(path, "rb") as file:
            contents.append(file.read())
    files = context.broadcast(contents)
    sides: list[Side] = []

    def encode(texts: list[bytes]) -> list[list]:
        if not sides:  # once a task
            sides.extend(make(content) for make, content in zip((byte_level_side, piece_side), files.value))
        return in_portions(texts, lambda some: align(some, *sides))

    new = {"n_best", "count_sum", *(f.split()[0] for f in FIELDS.split(", "))}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in new]
    links = saved(with_computed(df, text, FIELDS, encode, kept), "token-links")
    counts = (links.select(F.inline(F.arrays_zip("pairs", "times"))).groupBy("pairs").agg(F.sum("times").alias("n"))
              .orderBy("pairs").toPandas())
    pairs, n = counts["pairs"].to_numpy(np.int64), counts["n"].to_numpy(np.int64)
    highest = counts.groupby(pairs & 0xFFFFFFFF)["n"].transform("max").to_numpy(np.int64)
    table = context.broadcast((pairs, n, n == highest))
    return sum_counts(links, table).select(*kept, *sorted(new - {"pairs", "times"}))


def sum_counts(links: DataFrame, table) -> DataFrame:
    """``links`` with what the counts of their pairs amount to in place of the pairs."""
    import pyarrow as pa
    from pyspark.sql import types as T

    at, to = links.columns.index("pairs"), [c for c in links.columns if c not in ("pairs", "times")]
    carried = [links.columns.index(c) for c in to]
    schema = T.StructType([links.schema[c] for c in to]).add("n_best", "long").add("count_sum", "long")

    def run(batches):
        pairs, counts, best = table.value
        for batch in batches:
            held, times = batch.column(at), batch.column(at + 1).flatten().to_numpy(zero_copy_only=False)
            place = np.searchsorted(pairs, held.flatten().to_numpy(zero_copy_only=False))
            cuts = np.r_[0, np.cumsum(held.value_lengths().to_numpy(zero_copy_only=False))].astype(np.int64)
            sums = [np.diff(np.r_[0, np.cumsum(v * times)][cuts]) for v in (best[place], counts[place])]
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in carried),
                                              *(pa.array(s.astype(np.int64)) for s in sums)], names=schema.names)

    return links.mapInArrow(run, schema)
