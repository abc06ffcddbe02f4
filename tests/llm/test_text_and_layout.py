"""Page text, benchmark items, shards and packing, against plain versions."""

import os
import random
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import regex
from tokenizers import Tokenizer

import corpus_pipeline
from shopcast.llm import decontamination, html_text, packing, sharding

DOCS = "doc_id long, text string, size int, gone_id string, shard int, check int, part int, hash long"


def prose(r: random.Random, words: int) -> str:
    return " ".join("".join(r.choices("abcdefgh", k=r.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    r = random.Random(6)
    out = [prose(r, r.randint(1, 400)) for _ in range(120)]
    return [*out, out[3], out[3], None, "", "\n", "É ß x<|y", "a  b c　d", "word " * 30_000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, 1, "a", 2, 3, 4, 5) for i, t in enumerate(texts)] + [(None, "no id", *[None] * 6), (5, texts[5], *[None] * 6)]
    return spark.createDataFrame(rows, DOCS)


# Pages made up for the test, with the article's text.
PAGES = [
    ('<nav><a href="/">Home</a></nav><article><h1>On &amp; off</h1><p>The  cat\nsat on the <b>mat</b> and it was happy '
     "to be there for a long time.<p>So was the dog, which had been in the house of the old man since the spring."
     '</article><footer>Imprint</footer>',
     "On & off\nThe cat sat on the mat and it was happy to be there for a long time.\n"
     "So was the dog, which had been in the house of the old man since the spring."),
    ('<div class="cookie-banner">We use cookies and you have to accept them to be on this site with us.</div>'
     "<div><p>It is a fact that the river was once the border of the two countries and of their kings.</p>"
     '<p>Short.</p></div><div class="comments"><p>This is the best of all the texts that I have read on it so far.</p></div>',
     "It is a fact that the river was once the border of the two countries and of their kings.\nShort."),
    ("<script>var a = '<p>The cat was on the mat and it had to be there for the rest of the day.</p>';</script>", ""),
    ("", ""),
    (None, ""),
]


def test_main_text_of_pages(spark):
    rows = [(i, f"u{i}", page, "extra") for i, (page, _) in enumerate(PAGES)]
    found = html_text.extracted_pages(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    assert {r.id: (r.url, r.text, r.n_chars) for r in found} == {
        i: (f"u{i}", text, len(text)) for i, (_, text) in enumerate(PAGES)}


STORY = "It was the first of the days on which the ship had to be in the harbour of the old town."


@pytest.mark.parametrize("page", [
    "<form id=f><div><nav>Home</nav><article><p>{}</p></article></div></form>",
    "<form id=f><nav>Home</nav><div><p>{}</p></div></form><footer>Imprint</footer>",
    "<div class='has-sidebar'><article><p>{}</p></article><div class=sidebar><article>Other news</article></div></div>",
    "<div class='content-sidebar-wrap'><main><p>{}</p></main><aside><p>{}</p></aside></div>",
    "<div class='page with-sidebar'><p>{}</p></div>",
    "<div class='search'><article><p>{}</p><div class=comments><article><p>{}</p></article></div></article></div>",
    "<p>{}</p><form><p>{}</p></form>",
])
def test_wrappers_of_the_page_do_not_hide_it(page):
    assert html_text.main_text(page.replace("{}", STORY, 1).replace("{}", f"Not this: {STORY}")) == STORY


@pytest.mark.parametrize("page", [
    "<html><head><title>Ship</title><style>p {}</style><body><article><p>STORY</p></article>",
    "<article><div><button>Menu</div><p>STORY</p></article>",
    "<article><div><button>Menu</div><p>STORY</p><button>Share</button></article>",
    "<article><svg viewBox='0 0 1 1'><path d='M0'/><p>STORY</p></article>",
    "<article><select><option>One<option>Two<p>STORY</p></article>",
    "<article><object data=a><p>STORY</p></article>",
    "<article><button><div>Menu</div></button><video-player></video-player><p>STORY</p></article>",
])
def test_missing_end_tags_do_not_hide_the_article(page):
    assert html_text.main_text(page.replace("STORY", STORY)) == STORY


@pytest.mark.parametrize("story", [
    "Корабль стоял в гавани старого города уже третий день, и никто не знал, когда он снова выйдет в море.",
    "这艘船已经在老城的港口停了三天，没有人知道它什么时候会再次出海。" * 3,
])
def test_pages_in_other_languages_keep_their_article(story):
    notice = "All of the texts on this site are the property of their authors and of the editors."
    page = f"<nav><a href=/>{story}</a></nav><h1>Top</h1><div><p>{story}</p><p>{story}</p></div><p>{notice}</p>"
    assert html_text.main_text(page) == f"Top\n{story}\n{story}\n{notice}"


def test_long_page_is_kept_whole():
    article = "".join(f"<p>It was the {i}th of the days on which the ship had to be in the harbour of the town.</p>" for i in range(5000))
    assert html_text.main_text(f"<article>{article}</article>").count("\n") == 4999


def test_pages_of_many_blocks_or_open_marks_take_linear_time():
    started = time.process_time()
    short = "<article>" + "<p>Yes.</p>" * 60_000 + f"<p>{STORY}</p></article>"
    assert html_text.main_text(short).count("\n") == 60_000
    assert html_text.main_text(f"<article><p>{STORY}</p></article>" + "<! <? " * 60_000) == STORY
    assert time.process_time() - started < 30


def test_pages_of_an_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert html_text.extracted_pages(pages).count() == 0


def plain_words(text: str | None) -> list[str]:
    return [w for w in regex.split(r"[^\p{L}\p{N}]+", (text or "").lower()) if w]


def plain_shingles(words: list[str], width: int) -> set[tuple[str, ...]]:
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}


@pytest.fixture(scope="module")
def items(spark, texts):
    """Whole, half and altered quotes of the texts, short items, and items that occur nowhere."""
    r = random.Random(12)
    quotes = []
    for t in texts[:60]:
        words = t.split()
        part = words[len(words) // 4:len(words) // 4 + r.randint(3, 40)]
        if r.random() < 0.5:
            part[r.randrange(len(part))] = "changed"
        quotes.append(", ".join(part).upper())
    quotes += [None, "", "?!", "word", "word word word", prose(r, 30), quotes[0]]
    return spark.createDataFrame(list(enumerate(quotes)), "item_id int, text string")


def test_contained_items_match_every_pair(spark, docs, items):
    want = Counter()
    for item in items.collect():
        words = plain_words(item.text)
        width = min(5, len(words))
        parts = plain_shingles(words, width) if words else set()
        for doc in docs.distinct().collect():
            found = len(parts & plain_shingles(plain_words(doc.text), width)) if parts else 0
            if parts and found >= 0.8 * len(parts):
                want[doc.doc_id, item.item_id, len(parts), found] = 1
    got = decontamination.contained_items(docs, items).collect()
    assert Counter((r.id, r.item_id, r.n_shingles, r.n_found) for r in got) == want and len(want) > 30
    left = decontamination.without_contained(docs, items)
    assert left.columns == docs.columns
    leaked = {doc for doc, *_ in want}
    assert Counter(r.doc_id for r in left.collect()) == Counter(r.doc_id for r in docs.collect() if r.doc_id not in leaked)


def test_nothing_is_contained_in_or_from_empty_tables(docs, items):
    assert decontamination.contained_items(docs.filter("false"), items).count() == 0
    assert decontamination.contained_items(docs, items.filter("false")).count() == 0
    assert decontamination.without_contained(docs, items.filter("false")).count() == docs.count()


def test_shards_are_contiguous_and_balanced(docs, texts):
    rows = sharding.balanced_shards(docs, shards=4).collect()
    assert len(rows) == docs.count()
    by_shard = defaultdict(list)
    for r in rows:
        by_shard[r.shard].append(r)
        text = "no id" if r.id is None else texts[r.id] or ""
        assert (r.size, r.text_crc32) == (len(text.encode()) + 8, zlib.crc32(text.encode()))
    ends = []
    for shard in sorted(by_shard):
        part = sorted(by_shard[shard], key=lambda r: r.slot)
        assert [r.slot for r in part] == list(range(len(part)))
        ends += [r.id if r.id is not None else -1 for r in part]
    assert ends == sorted(ends)
    largest, share = max(r.size for r in rows), sum(r.size for r in rows) / 4
    assert all(abs(sum(r.size for r in part) - share) <= largest for part in by_shard.values())
    assert sharding.balanced_shards(docs.filter("false")).count() == 0


def test_packed_tokens_are_those_of_the_tokenizer(spark, docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = packing.packed(docs, path, size=256).collect()
    encode = Tokenizer.from_file(path).encode
    pieces = defaultdict(list)
    for r in rows:
        pieces[r.id].append(r)
    assert set(pieces) == {None, *range(len(texts))}
    for number, text in enumerate(texts):
        if number == 5:  # stands twice in the table
            continue
        want = [*encode(text or "", add_special_tokens=False).ids, 1]
        found = sorted(pieces[number], key=lambda r: r.start)
        assert np.frombuffer(b"".join(r.ids for r in found), "<u4").tolist() == want
        assert [r.start for r in found] == np.cumsum([0, *[r.length for r in found[:-1]]]).tolist()
        assert {r.doc_tokens for r in found} == {len(want)}
        assert all(zlib.crc32(r.ids) == r.ids_crc32 for r in found)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        ends = [a + n for a, n in sorted(places)]
        assert [a for a, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert sum(r.length for r in rows) > 0.98 * 256 * (len(sequences) - 1)
    assert packing.packed(docs.filter("false"), path).count() == 0


def test_special_tokens_in_capitals_are_ordinary_text():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["The End <|ENDOFTEXT|> Of It", "a<|endoftext|>B <|EndOfText|>.", "<|startoftext|> X<|Y"]
    found = [np.frombuffer(ids, "<u4").tolist() for ids in packing.WordEncoder(path).encode([t.encode() for t in texts])]
    assert found == [Tokenizer.from_file(path).encode(t, add_special_tokens=False).ids for t in texts]


def test_letters_that_grow_in_lower_case_keep_their_tokens():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    r = random.Random(17)
    texts = ["".join(r.choices("İi abI.,!ß", k=r.randint(1, 12))) for _ in range(3000)]
    found = [np.frombuffer(ids, "<u4").tolist() for ids in packing.WordEncoder(path).encode([t.encode() for t in texts])]
    assert found == [
        e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]


def test_patterns_hold_every_length_once():
    r = random.Random(2)
    histogram = {n: r.randint(1, 50) for n in r.sample(range(1, 101), 40)}
    patterns = packing.shortest_pack_first(histogram, 100)
    held = Counter()
    for packs, lengths in patterns:
        assert sum(lengths) <= 100
        held.update({n: packs * k for n, k in Counter(lengths).items()})
    assert held == histogram


def test_pipeline_drops_copies_junk_and_leaks(spark, tmp_path):
    """Documents made up for the test go through every stage."""
    r = random.Random(21)
    clean = [prose(r, 120) for _ in range(80)]
    junk = [" ".join(f"{w}%%%" for w in prose(r, 60).split()) for _ in range(80)]
    item = prose(r, 40)
    near = clean[1].split()
    near[60] = "edited"
    extra = [clean[0], " ".join(near), f"{prose(r, 30)} {item} {prose(r, 30)}"]
    rows = [(i, t, "en", "s", len(t)) for i, t in enumerate(clean + junk + extra)]
    tables = {"documents": (rows, "doc_id long, text string, lang string, source string, n_chars long"),
              "labels": ([(i, int(i < 80), 0) for i in range(160)], "doc_id long, quality int, toxic int"),
              "benchmark": ([(0, item)], "item_id long, text string")}
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns, name
    left = {x.doc_id for x in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().collect()}
    assert left <= {*range(1, 80), 160, 161} and 160 in left and 162 not in left
    assert len(left & {1, 161}) >= 1 and set(range(2, 80)) <= left
