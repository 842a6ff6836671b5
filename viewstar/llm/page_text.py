"""Main text of web pages, with boilerplate found by its repetition on a host.

A page's markup gives its blocks of text and what they belong to: parts that are never
main text (menus, footers, forms, adverts, comments ...), a declared article, or neither.
Text outside the article of a page that declares one is dropped.

Names such as sidebar, header or ad mark side parts, but also wrappers of whole pages.  So an
article inside a side part counts if there is none elsewhere, and a side part with running
text that leaves next to no text beside it is the page itself.  Within a line such names drop
nothing, unless the whole block consists of elements that bear them.

Runs of ``RUN`` words that stand on several pages of a host are boilerplate.  Tasks sort
the suffixes of their pages' word streams as far as ``RUN`` words; suffixes that agree
that far are one run, and the pages it stands on are counted.  The counts are summed over
all pages of the host, however many there are, and stored as sorted arrays by run hash.
A second pass over the pages looks their runs up, so pages themselves are never shuffled.
Equal pages of a host count as one.

Outside a declared article a repeat is boilerplate if it stands on at least
``SHARED_FROM`` pages and a share of ``SHARED`` of the host's pages, and if it is a whole
block or ``LONG`` words.  Inside an article a run must stand on most pages of the host,
since articles quote and repeat each other.  A page that would lose most of its words is a
copy of others, not boilerplate, and stays whole; as pages without a declared article hold
more boilerplate, they must lose more for that.

Null and empty pages have an empty text.  A page without a host in its url is compared with
no other.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewstar.llm.arrays import merged, pack, read_array, unpack, write_array
from viewstar.llm.kneser_ney import HASH_BITS
from viewstar.session import fresh_dir

RUN = 6
MOST_PAGES_FROM = 8
SHARED_FROM, SHARED, LONG = 3, 0.1, 10
MOST_OF_ARTICLE, MOST_OF_PAGE = 0.5, 0.75
ONE_PAGE = 1 << 32
SHARD_BYTES = 16 << 20
WORDS_AT_ONCE = 1 << 20

#: What a text belongs to; the negative of a kind is a side part inside it.  Parts that only
#: their names mark as adverts, comments and so on are lost, but may be wrappers of an article.
DROPPED, OPEN, ARTICLE, SIDE_ARTICLE, LAST_ARTICLE, NAMED, COMMENTS = range(7)
_LOST = frozenset((DROPPED, NAMED, COMMENTS))

#: Attributes, read forwards only: a broken tag ends where the next one begins.
_ATTRIBUTES = r"""(?:[^<>"'=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|["'=])*+"""
_TOKEN = re.compile(rf"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg)\b{_ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
                    rf"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)({_ATTRIBUTES})>|<[!?][^<>]*+>", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                    "strike strong sub sup time tt u var wbr".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_NEVER_MAIN = frozenset("nav footer aside iframe button select menu dialog head object".split())
_NEVER_MAIN_NAMES = frozenset("ad ads advert adverts advertisement comment comments promo related sponsored".split())
_COMMENT_NAMES = frozenset(("comment", "comments"))
_SIDE = frozenset("form header".split())
_SIDE_NAMES = frozenset(
    "banner breadcrumb breadcrumbs consent cookie cookies footer header menu nav navbar navigation newsletter notice "
    "popup share sharing sidebar social subscribe toolbar widget".split())
_MAIN_NAMES = frozenset(("main", "articlebody"))


def blocks_of(page: str) -> list[tuple[int, str]]:
    """(kind, text) of each main block of a page, in order, references decoded and white space single."""
    out: list[tuple[int, str]] = []
    stack: list[tuple[str, int]] = []
    still_open: Counter = Counter()
    kind, held, at = OPEN, [], 0
    #: Side parts within a line, and whether the block has text outside them.
    aside, plain = 0, False

    def close() -> None:
        nonlocal plain
        text = " ".join(html.unescape("".join(held)).split())
        if text and abs(kind) not in _LOST and plain:
            out.append((kind, text))
        held.clear()
        plain = False

    def add(text: str) -> None:
        nonlocal plain
        held.append(text)
        plain = plain or not aside and not text.isspace() and text != ""

    for tag in _TOKEN.finditer(page):
        add(page[at:tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name not in _INLINE:
            close()
        if name in _VOID:
            if name == "br":
                held.append(" ")
        elif tag[2]:
            while still_open[name]:
                last, before = stack.pop()
                still_open[last] -= 1
                if last in _INLINE:
                    aside -= before
                else:
                    if before != kind:
                        close()
                    kind = before
                if last == name:
                    break
        elif name in _INLINE:
            # A link named share inside a sentence is part of it; alone in a block it is not.
            side = bool(tag[4] and names_in(tag[4])[1] & (_SIDE_NAMES | _NEVER_MAIN_NAMES) or name in _NEVER_MAIN)
            stack.append((name, side))
            still_open[name] += 1
            aside += side
        else:
            inside = kind_inside(name, tag[4], kind)
            if inside != kind:
                close()
            stack.append((name, kind))
            still_open[name] += 1
            kind = inside
    add(page[at:])
    close()
    return main_blocks(out)


def names_in(attributes: str) -> tuple[set[str], set[str]]:
    """The names an element bears in its class, id and role, and the parts they are made of."""
    names = {name for found in _NAMES.findall(attributes) for name in "".join(found).lower().split()}
    return names, {part for name in names for part in re.split(r"[_-]+", name)}


def kind_inside(name: str, attributes: str, kind: int) -> int:
    """What the text of a block element belongs to, given what the element stands in."""
    names, parts = names_in(attributes) if attributes else (set(), set())
    if name in _HEADINGS:
        parts.discard("header")
    if name in ("html", "body"):
        return kind
    if name in _NEVER_MAIN:
        return DROPPED
    side = name in _SIDE and not (name == "header" and kind in (ARTICLE, SIDE_ARTICLE)) or parts & _SIDE_NAMES
    if name in ("article", "main") or parts & _MAIN_NAMES and not side and not parts & _NEVER_MAIN_NAMES:
        # An article opens any wrapper that only a name has closed.  One that is named a comment,
        # or stands among comments, counts if there is nothing else.
        if kind == COMMENTS or abs(kind) != ARTICLE and names & _COMMENT_NAMES:
            return LAST_ARTICLE
        if kind in (OPEN, -OPEN, NAMED, -NAMED):
            return SIDE_ARTICLE if side or kind != OPEN or names & _NEVER_MAIN_NAMES else ARTICLE
    if parts & _COMMENT_NAMES:
        return DROPPED if kind == DROPPED else COMMENTS
    if parts & _NEVER_MAIN_NAMES:
        return kind if kind in _LOST else NAMED
    return -abs(kind) if side else kind


def main_blocks(blocks: list[tuple[int, str]]) -> list[tuple[int, str]]:
    """The blocks of the declared article, or else all that are not in side parts."""
    for kind in (ARTICLE, SIDE_ARTICLE, OPEN, LAST_ARTICLE):
        main, side = ([text for k, text in blocks if k == wanted] for wanted in (kind, -kind))
        if sum(map(len, side)) > 9 * sum(map(len, main)) and any(text.count(" ") >= LONG for text in side):
            main = [text for k, text in blocks if abs(k) == kind]
        if main:
            return [(OPEN if kind == OPEN else ARTICLE, text) for text in main]
    return []


def sorted_runs(words: np.ndarray, blocks: np.ndarray, pages: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of all runs of ``RUN`` words in suffix order, the number of the run each
    starts, and whether it is the run's first on its page.  Runs end with their block.

    The suffix array is sorted as far as runs matter: ranks of one word are doubled to
    two, four and so on, until they cover ``RUN``.
    """
    n = len(words) - RUN + 1
    if n < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    rank, length = np.unique(words, return_inverse=True)[1].astype(np.uint64), 1
    while length < RUN:
        step = min(length, RUN - length)
        pair = rank[:-step] * np.uint64(len(words) + 1) + rank[step:]
        rank, length = np.unique(pair, return_inverse=True)[1].astype(np.uint64), length + step
    starts = np.flatnonzero(blocks[:n] == blocks[RUN - 1:])
    starts = starts[np.argsort(rank[starts], kind="stable")]  # pages stay in order within a run
    ranks, home = rank[starts], pages[starts]
    new_run = np.r_[True, ranks[1:] != ranks[:-1]][:len(starts)]
    return starts, np.cumsum(new_run) - 1, new_run | np.r_[True, home[1:] != home[:-1]][:len(starts)]


def run_keys(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hashes of the runs that begin at ``starts``."""
    key = np.zeros(len(starts), np.uint64)
    for k in range(RUN):
        key = (key ^ words[starts + k]) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(32)
    return key >> np.uint64(64 - HASH_BITS)


def repeated(words: np.ndarray, blocks: np.ndarray, pages: np.ndarray,
             pages_of: Callable[[np.ndarray], np.ndarray] | None = None) -> np.ndarray:
    """For each word, on how many pages the most widespread run of ``RUN`` words over it stands.

    ``pages_of`` gives the number of pages for run hashes; without it the given pages are all.
    """
    spread = np.ones(len(words), np.int64)
    if pages_of:
        starts = np.flatnonzero(blocks[:max(len(words) - RUN + 1, 0)] == blocks[RUN - 1:])
        on_pages = pages_of(run_keys(words, starts))
    else:
        starts, run, new_page = sorted_runs(words, blocks, pages)
        on_pages = np.bincount(run, weights=new_page).astype(np.int64)[run]
    wide = on_pages > 1
    for k in range(RUN):
        np.maximum.at(spread, starts[wide] + k, on_pages[wide])
    return spread


class PageRun:
    """Some pages, and the words of their main blocks in one stream."""

    def __init__(self, hosts: list[int], pages: list[str | None]):
        self.hosts = np.array(hosts, np.int64).view(np.uint64)
        self.blocks = [blocks_of(page or "") for page in pages]
        self.words = [[text.split(" ") for _, text in blocks] for blocks in self.blocks]
        self.sizes = [sum(map(len, page)) for page in self.words]
        # A block shorter than a run is filled up, so it repeats only as a whole.
        lengths = [max(len(block), RUN) for page in self.words for block in page]
        filled = [sum(max(len(block), RUN) for block in page) for page in self.words]
        self.stream, self.real, at = np.zeros(sum(lengths), np.uint64), np.zeros(sum(lengths), bool), 0
        for block, length in zip((block for page in self.words for block in page), lengths):
            self.stream[at:at + len(block)] = [xxhash.xxh3_64_intdigest(w) for w in block]
            self.real[at:at + len(block)] = True
            at += length
        self.block_of = np.repeat(np.arange(len(lengths)), lengths)
        self.page_of = np.repeat(np.arange(len(pages)), filled)
        # Words of different hosts differ, so runs never repeat across hosts.
        self.stream ^= self.hosts[self.page_of]
        self.host_keys = self.hosts >> np.uint64(64 - HASH_BITS)

    def counts(self, copies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the runs and hosts, in order, and the number of pages with each, in
        parts of ``ONE_PAGE``.  Each of a page's ``copies`` counts for its share of one page."""
        weights = np.uint64(ONE_PAGE) // copies.astype(np.uint64)
        starts, run, new_page = sorted_runs(self.stream, self.block_of, self.page_of)
        first = np.flatnonzero(np.diff(run, prepend=-1))
        on_pages = np.bincount(run, weights=new_page * weights[self.page_of[starts]]).astype(np.uint64)
        (keys,), (n,) = merged([np.r_[run_keys(self.stream, starts[first]), self.host_keys]], [np.r_[on_pages, weights]])
        return keys, n

    def texts(self, pages_of: Callable[[np.ndarray], np.ndarray]) -> list[str]:
        """The main text of each page."""
        spread = repeated(self.stream, self.block_of, self.page_of, pages_of)[self.real]
        out, at = [], 0
        for blocks, words, size, on_host in zip(self.blocks, self.words, self.sizes, pages_of(self.host_keys)):
            gone = boilerplate(spread[at:at + size], [len(block) for block in words],
                               bool(blocks) and blocks[0][0] == ARTICLE, on_host)
            at += size
            if not gone.any():
                out.append("\n".join(text for _, text in blocks))
                continue
            left, k = [], 0
            for block in words:
                stays = [w for w, lost in zip(block, gone[k:k + len(block)]) if not lost]
                k += len(block)
                if stays:
                    left.append(" ".join(stays))
            out.append("\n".join(left))
        return out


def boilerplate(spread: np.ndarray, lengths: list[int], article: bool, on_host: int) -> np.ndarray:
    """Which words of a page are boilerplate, given on how many of the host's pages each
    repeats and the lengths of the page's blocks."""
    if article:
        gone = spread > max(on_host / 2, MOST_PAGES_FROM)
    else:
        gone = spread >= max(on_host * SHARED, SHARED_FROM)
        if gone.any():
            edges = np.cumsum([0, *lengths])
            cuts = np.union1d(edges, np.flatnonzero(np.diff(gone)) + 1)
            whole = np.isin(cuts, edges)
            for k in np.flatnonzero((np.diff(cuts) < LONG) & ~(whole[:-1] & whole[1:])):
                gone[cuts[k]:cuts[k + 1]] = False
    if gone.sum() > len(gone) * (MOST_OF_ARTICLE if article else MOST_OF_PAGE):
        gone[:] = False
    return gone


def in_portions(batch: pa.RecordBatch) -> Iterator[tuple[slice, PageRun]]:
    """Runs of whole pages from a batch of (host, page, ...) rows, bounded by their size."""
    hosts, pages = batch.column(0).to_pylist(), batch.column(1).to_pylist()
    first, size = 0, 0
    for k, page in enumerate(pages, start=1):
        size += len(page or "")
        if size >= 8 * WORDS_AT_ONCE or k == len(pages):
            yield slice(first, k), PageRun(hosts[first:k], pages[first:k])
            first, size = k, 0


def shard_edges(shards: int) -> np.ndarray:
    """First hash of every shard, and one past the last hash."""
    return np.array([-(-(k << HASH_BITS) // shards) for k in range(shards + 1)], np.uint64)


def count_keys(df: DataFrame, keys_of: Callable[[pa.RecordBatch], Iterator[tuple[np.ndarray, np.ndarray]]],
               shards: int, least: int, unit: int = 1) -> str:
    """Sum the numbers that ``keys_of`` gives for sorted keys over all of ``df``, and store
    sums of at least ``least`` units in a new folder, by ranges of keys."""
    folder, edges = fresh_dir(df.sparkSession, "page-runs"), shard_edges(shards)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for keys, n in keys_of(batch):
                cuts = np.searchsorted(keys, edges)
                full = np.flatnonzero(np.diff(cuts))
                # Steps between sorted keys take fewer bytes than the keys.
                blocks = [pack(np.diff(keys[cuts[k]:cuts[k + 1]], prepend=np.uint64(0)), n[cuts[k]:cuts[k + 1]]) for k in full]
                yield pa.RecordBatch.from_arrays([pa.array(full, pa.int32()), pa.array(blocks, pa.binary())], names=["shard", "counts"])

    def store(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        steps, n = zip(*(unpack([block], 2) for block in rows["counts"]))
        (keys,), (n,) = merged([np.concatenate([np.cumsum(s, dtype=np.uint64) for s in steps])], [np.concatenate(n)])
        n = (n + np.uint64(unit // 2)) // np.uint64(unit)
        kept = n >= least
        write_array(folder, f"counts-{key[0]}", np.stack([keys[kept], n[kept]]))
        return pd.DataFrame({"stored": [int(kept.sum())]})

    (df.mapInArrow(count, "shard int, counts binary").groupBy("shard").applyInPandas(store, "stored long")
     .agg(F.sum("stored")).first())
    return folder


def stored_counts(folder: str, shards: int, keys: np.ndarray) -> np.ndarray:
    """What :func:`count_keys` stored for each key, 1 for others."""
    asked, at = np.unique(keys, return_inverse=True)
    found, cuts = np.ones(len(asked), np.int64), np.searchsorted(asked, shard_edges(shards))
    for shard in np.flatnonzero(np.diff(cuts)):
        part = slice(cuts[shard], cuts[shard + 1])
        try:
            stored, n = read_array(folder, f"counts-{shard}")
        except FileNotFoundError:  # nothing was counted in this range
            continue
        if len(stored):
            place = np.minimum(np.searchsorted(stored, asked[part]), len(stored) - 1)
            found[part] = np.where(stored[place] == asked[part], n[place], 1)
    return found[at]


def extract_text(df: DataFrame, ident: str, url: str, page: str, name: str = "text") -> DataFrame:
    """(ident, url, text) for every page of ``df``."""
    from pyspark.sql.pandas.types import to_arrow_schema

    host = F.lower(F.coalesce(F.regexp_extract(F.col(url), r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))
    same = F.xxhash64(host, F.col(page))
    home = F.when(host == "", same).otherwise(F.xxhash64(host)).alias("_host")
    rows = df.select(home, F.col(page).alias("_page"), F.col(ident), F.col(url))
    size = df.agg(F.sum(F.octet_length(page))).first()[0] or 0
    shards = max(4, -(-size // SHARD_BYTES))

    def page_keys(batch: pa.RecordBatch) -> np.ndarray:
        return batch.column(batch.num_columns - 1).to_numpy().view(np.uint64) >> np.uint64(64 - HASH_BITS)

    def pages(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        (keys,), (n,) = merged([page_keys(batch)], [np.ones(batch.num_rows, np.uint64)])
        yield keys, n

    def runs(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        number = stored_counts(copies, shards, page_keys(batch))
        for part, portion in in_portions(batch):
            yield portion.counts(number[part])

    copies = count_keys(df.select(same.alias("_same")), pages, shards, least=2)
    folder = count_keys(df.select(home, F.col(page).alias("_page"), same.alias("_same")), runs, shards, SHARED_FROM, ONE_PAGE)
    schema = T.StructType([rows.schema[ident], rows.schema[url], T.StructField(name, T.StringType())])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, portion in in_portions(batch):
                texts = portion.texts(lambda keys: stored_counts(folder, shards, keys))
                kept = [batch.column(k).slice(part.start, part.stop - part.start) for k in (2, 3)]
                yield pa.RecordBatch.from_arrays([*(c.cast(f.type) for c, f in zip(kept, arrow)), pa.array(texts, arrow[2].type)], schema=arrow)

    return rows.mapInArrow(run, schema)
