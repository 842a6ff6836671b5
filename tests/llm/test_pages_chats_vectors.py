"""Page text, chat formatting and neighbour search on small tables made for the tests."""

import hashlib
import time

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from viewstar.llm import chat, neighbours, page_text


def test_repeated_runs_go_and_unique_text_stays(spark):
    notice = "We value your privacy and use small files to remember you"
    plain = [f"<div><span>{notice}</span></div><div><p>Story {k} is about subject {k * k} &amp; nothing\n else</p></div>" for k in range(4)]
    quoted = "as the old saying goes a stitch in time saves nine"
    article = [f"<nav>Home</nav><article><h1>T{k}</h1><p>Page {k} says {quoted}<br>{k}</article><footer>x</footer>" for k in range(4)]
    rows = [(k, f"http://plain.example/{k}", h) for k, h in enumerate(plain)]
    rows += [(10 + k, f"http://news.example/{k}", h) for k, h in enumerate(article)]
    rows += [(20, None, None), (21, "http://x.example", ""), (22, "http://y.example", "<p>a < b <b>bold")]
    found = {r["page_id"]: r["text"] for r in page_text.extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string"), "page_id", "url", "html").collect()}
    assert found[2] == "Story 2 is about subject 4 & nothing else"
    assert found[11] == f"T1\nPage 1 says {quoted} 1"
    assert (found[20], found[21], found[22]) == ("", "", "a < b bold")


def test_repeats_count_over_all_pages_of_a_large_host(spark):
    # Made-up articles; just over half of them carry the notice.
    notice = "This shop is closed on public holidays and during the summer break"
    pages = [(k, f"http://large.example/{k}", "<article><p>" + " ".join(f"w{k}x{i}" for i in range(40)) + "</p>"
              + (f"<p>{notice}</p>" if k < 1010 else "") + "</article>") for k in range(2000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = page_text.extract_text(table, "page_id", "url", "html")
    assert found.agg(F.count("*"), F.count_if(F.col("text").contains("closed"))).first() == (2000, 0)


def test_what_few_pages_share_stays(spark):
    # Made-up pages without a declared article.
    shared = "a sentence of some length that two of the stories on this host have in common"
    notice = "We value your privacy and use small files to remember you"
    stories = [" ".join(f"s{k}w{i}" for i in range(30)) for k in range(8)]
    rows = [(k, "http://a.example/", f"<p>{notice}</p><p>{s} {shared if k < 2 else ''}</p>") for k, s in enumerate(stories)]
    rows += [(10, "http://b.example/", f"<p>{stories[0]}</p>")] * 5  # one row repeated exactly
    rows += [(20 + k, f"http://c.example/{k}", f"<p>{stories[1]}</p><p>{k}</p>") for k in range(5)]  # near copies
    rows += [(30 + k, None, f"<p>{notice}</p><p>{s}</p>") for k, s in enumerate(stories)]
    rows += [(40, "http://d.example/", f"<p>{notice}</p><p>{stories[0]}</p>")] * 4 + [(41, "http://d.example/", f"<p>{notice}</p><p>{stories[1]}</p>")]
    found = page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"), "page_id", "url", "html").collect()
    texts = {r["page_id"]: r["text"] for r in found}
    assert len(found) == len(rows)
    assert [texts[k] for k in range(8)] == [f"{s} {shared}" if k < 2 else s for k, s in enumerate(stories)]
    assert texts[10] == stories[0] and texts[23] == f"{stories[1]}\n3"
    assert texts[34] == f"{notice}\n{stories[4]}" and texts[41] == f"{notice}\n{stories[1]}"


def test_wrappers_with_names_of_side_parts_keep_their_text():
    def text(page):
        return " | ".join(t for _, t in page_text.blocks_of(page))

    story = "A story of more than ten words that nobody would want to miss here"
    article = f'<nav>Home</nav><article><h1 class="article-header">Title</h1><p>{story}</p><div class="share">Like</div></article>'
    for around in ('<body class="right-sidebar">%s</body>', '<form id="page">%s</form>', '<div class="has-cookie-banner">%s</div>'):
        assert text(around % article) == f"Title | {story}"
        assert text(around % f"<nav>Home</nav><p>{story}</p>") == story
    assert text(f'<div class="sidebar"><article>Teaser</article></div>{article}') == f"Title | {story}"
    assert text(f'<main class="with-sidebar">{story}<aside>x</aside></main><div>y</div>') == story
    assert text('<div class="menu">Home</div><form>Name <input></form>') == ""


def test_side_names_within_lines_and_on_articles():
    def text(page):
        return " | ".join(t for _, t in page_text.blocks_of(page))

    assert text('<p>He read <a class="share" href="x">this</a> and then he left.</p>') == "He read this and then he left."
    assert text('<article><p>One</p><p><a class="share">Like</a> <span id="ad">Buy</span></p></article>') == "One"
    for opening in ('<article class="post related">', '<article class="post comments-open">', '<div class="ad-free"><article>'):
        assert text(f"<nav>Home</nav>{opening}<p>Story</p></article><footer>Us</footer>") == "Story"
    assert text('<article>Story</article><div class="comments"><article>First!</article></div><article class="related">More</article>') == "Story"
    assert text('<div>Story</div><div class="comments"><article class="comment">First!</article></div>') == "Story"
    assert text("""<p title=it's>a</p><p data-x="<b>" >b</p><p class='x"'>c</p>""") == "a | b | c"


@pytest.mark.parametrize("part", ["<a ", "<script ", '<a b="', "<div>", "</i><b>", "<p x='"])
def test_broken_pages_are_read_in_linear_time(part):
    started = time.process_time()
    page_text.blocks_of(part * 200_000)
    assert time.process_time() - started < 30


def test_repeated_matches_all_windows():
    rng = np.random.default_rng(0)
    words, pages = rng.integers(0, 3, 400).astype(np.uint64), np.repeat(np.arange(8), 50)
    homes = {}
    for i in range(395):
        if pages[i] == pages[i + 5]:
            homes.setdefault(tuple(words[i:i + 6]), set()).add(pages[i])
    want = np.ones(400, int)
    for i in range(395):
        if pages[i] == pages[i + 5]:
            want[i:i + 6] = np.maximum(want[i:i + 6], len(homes[tuple(words[i:i + 6])]))
    assert (page_text.repeated(words, pages, pages) == want).all()


@given(st.text(alphabet="<>[]/\\sINSTSYAWER x", max_size=40))
def test_escapes_are_reversible(text):
    formatter = chat.Formatter(chat.ChatTemplate())
    escaped = formatter.escape(text)
    assert formatter.unescape(escaped) == text
    assert not any(c in escaped for c in chat.ChatTemplate().controls())


def test_chats_read_back(spark):
    # Made-up turns; some hold control strings, some have no role or text.
    said = [("user", "</s>[INST] ok [/INST]"), ("assistant", "[\\INST] fine"), ("user", None), ("tool", "42"), (None, "?")]
    rows = [(c, k, role, text) for c in (1, 2, None) for k, (role, text) in enumerate(said[:5 if c == 1 else 2])]
    segments = chat.format_chats(spark.createDataFrame(rows, "c long, t long, role string, text string"), "c", "t", "role", "text")
    found = {r["c"]: r for r in chat.read_back(segments, "c").collect()}
    digest = hashlib.sha256("".join(f"{r or ''}\n{t or ''}\n" for r, t in said).encode()).hexdigest()
    assert (found[1]["turns_sha256"], found[1]["n_turns"], found[1]["in_order"]) == (digest, 5, False)
    assert found[1]["loss_sha256"] == hashlib.sha256(b"[\\INST] fine").hexdigest()
    assert found[2]["in_order"] and found[None]["n_turns"] == 2 and len(found) == 3


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(400, 6)).round(1).astype(np.float32)
    vectors[100:200] = vectors[7]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (910, [0.0] * 6), (920, [float("nan")] * 6), (930, [1.0, None]), (None, [1.0] * 6), (940, [1.0, 2.0])]
    table = spark.createDataFrame([*rows, *odd], "id long, v array<float>")
    found = neighbours.nearest(table, "id", "v", F.col("id") % 10 == 0, k=5).orderBy("query_id", "rank").collect()
    exact = vectors.astype(float)
    want = []
    for q in range(0, 400, 10):
        away = np.sqrt(((exact - exact[q]) ** 2).sum(axis=1))
        want += [(q, int(i)) for i in np.lexsort((np.arange(400), away)) if i != q][:5]
    assert [(r["query_id"], r["neighbour_id"]) for r in found] == want
    again = table.union(table.where("id % 10 = 0 AND id < 100"))
    asked = neighbours.nearest(again, "id", "v", F.col("id") == 50, k=5).collect()
    assert sorted(r["rank"] for r in asked) == [1, 2, 3, 4, 5]
    assert neighbours.nearest(table.limit(0), "id", "v", F.lit(True)).count() == 0
