"""Near copies, exact copies and repeated passages, each against a brute-force version."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from shopcast.llm import exact_dedup, repeats, simhash
from shopcast.llm.components import components

DOCS = "doc_id long, text string, root string, id string, value int"


def prose(random_state: random.Random, words: int) -> str:
    return " ".join("".join(random_state.choices("abcdefgh", k=random_state.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Texts made up for the test: copies, small edits, odd white space, null, empty and repeated rows."""
    r = random.Random(3)
    texts = [prose(r, r.randint(1, 300)) for _ in range(60)]
    shared = prose(r, 100)
    out = []
    for t in texts:
        out += [t] * r.choice([1, 1, 2, 5])
        words = t.split()
        words[len(words) // 2] = "edited"
        out.append(" ".join(words))
    out += [None, "", "  \t\n", "word", "Word", "é ß x", "ab " * 400, "ab " * 401, prose(r, 3000)]
    out += [prose(r, 20) + shared + prose(r, 20) for _ in range(12)]
    found = [(i, t, "x", "y", i) for i, t in enumerate(out)]
    return [*found, found[0], found[70], (None, out[0], None, None, None), (None, "no id", None, None, None)]


def plain_fingerprint(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(len(words) - 3)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_all_pairs(spark, rows):
    found = simhash.simhash_groups(spark.createDataFrame(rows, DOCS)).collect()
    prints = [plain_fingerprint(t) for _, t, *_ in rows]
    root = list(range(len(rows)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4:
                root[top(i)] = top(j)
    lowest = defaultdict(list)
    for i, row in enumerate(rows):
        lowest[top(i)] += [row[0]] if row[0] is not None else []
    want = Counter((row[0], p, min(lowest[top(i)], default=None)) for i, (row, p) in enumerate(zip(rows, prints)))
    assert Counter((r.id, r.fp % (1 << 64), r.component_id) for r in found) == want


def test_crowded_fingerprints_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET_TILE", 16)
    r = random.Random(5)
    center = r.getrandbits(63)
    values = {center ^ (1 << r.randrange(60)) ^ (1 << r.randrange(60)) for _ in range(300)} | {r.getrandbits(63) for _ in range(50)}
    links = simhash.close_links(spark.createDataFrame([(v,) for v in values], "fp long"))
    roots = {x.node: x.root for x in components(links).collect()}
    near = {v for v in values if (v ^ center).bit_count() <= 2}
    assert len({roots[v] for v in near}) == 1
    assert links.count() < 5 * 20 * len(values)


def test_tiles_find_every_close_pair(monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 8)
    r = np.random.default_rng(1)
    x = r.integers(0, 1 << 12, 100).astype(np.uint64)
    x = x[np.argsort(np.bitwise_count(x), kind="stable")]
    pairs = {(int(i), int(j)) for a, b in simhash.close_pairs(x, None, 2) for i, j in zip(a, b)}
    assert pairs == {(i, j) for i in range(100) for j in range(i + 1, 100) if int(x[i] ^ x[j]).bit_count() <= 2}


def test_components_of_chains_and_empty_graph(spark):
    r = random.Random(9)
    names = [r.getrandbits(60) for _ in range(200)]
    edges = [(names[i], names[i + 1]) for i in range(199) if i % 50 != 49]
    found = defaultdict(set)
    for x in components(spark.createDataFrame(edges, "a long, b long")).collect():
        found[x.root].add(x.node)
    assert sorted(map(len, found.values())) == [50] * 4
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_exact_duplicates_match_grouping_by_text(spark, rows):
    groups = defaultdict(list)
    for number, text, *_ in rows:
        groups[text or ""].append(number)
    want = Counter()
    for number, text, *_ in rows:
        keep = max((n for n in groups[text or ""] if n is not None), default=None)
        want[number, keep, len(groups[text or ""]), number == keep, hashlib.sha256((text or "").encode()).hexdigest()] += 1
    docs = spark.createDataFrame(rows, DOCS)
    assert Counter(map(tuple, exact_dedup.exact_duplicates(docs).collect())) == want
    left = exact_dedup.without_duplicates(docs)
    assert left.columns == docs.columns
    assert Counter(x.text or "" for x in left.collect()) == Counter(dict.fromkeys(groups, 1))


def test_spilled_content_gives_the_same_groups():
    r = random.Random(1)
    entries = [(hash(t := r.choice("abc") * r.randint(1, 40)) & 7, t.encode(), i, 1) for i in range(3000)]
    want = {}
    for _, text, i, _ in entries:
        want[text] = (i, want.get(text, (0, 0))[1] + 1)
    found = list(exact_dedup.grace_fold(iter(entries), room=900))
    assert {c: (last, n) for _, c, last, n in found} == want and len(found) == len(want)


def removed_by_brute_force(texts: list[bytes], length: int) -> list[tuple[int, int, str]]:
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = np.zeros(len(t) + 1, dtype=int)
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i:i + length] = 1
        kept = bytes(b for b, g in zip(t, gone) if not g)
        out.append((int(gone.sum()), int((np.diff(gone, prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest()))
    return out


@pytest.mark.parametrize("crowd", [2000, 3])
def test_repeats_match_brute_force(spark, rows, crowd, monkeypatch):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    found = repeats.without_repeats(spark.createDataFrame(rows, DOCS)).collect()
    texts = [(t or "").encode() for _, t, *_ in rows]
    want = Counter((n, len(t), *x) for (n, *_), t, x in zip(rows, texts, removed_by_brute_force(texts, 400)))
    assert Counter((x.id, x.n_bytes, x.n_removed, len(x.removed), x.kept_sha256) for x in found) == want
    assert sum(x.n_removed > 0 for x in found) > 20


def test_passage_at_the_end_of_a_text_hides_no_longer_repeat():
    r = random.Random(14)
    for _ in range(300):
        passage = bytes(r.choices(b"abc", k=8))
        texts = [bytes(r.choices(b"abc", k=r.randint(0, 4))) + passage + tail for tail in (b"", b"b", b"ba", b"bc")]
        r.shuffle(texts)
        text, offset, found = repeats.maximal_repeats(texts, np.array([max(len(t) - 5, 0) for t in texts]), 6)
        covered = [set() for _ in texts]
        for first, last, size in found:
            for i in range(first, last + 1):
                covered[text[i]].update(range(offset[i], offset[i] + size))
        assert [len(c) for c in covered] == [removed for removed, *_ in removed_by_brute_force(texts, 6)]


def test_maximal_repeats_list_every_occurrence():
    texts = [b"xxabcdefyy", b"zabcdefw", b"qabcdeq", b"abcdabcd"]
    text, offset, found = repeats.maximal_repeats(texts, np.array([len(t) for t in texts]), 4)
    groups = {texts[text[a]][offset[a]:offset[a] + n]: {(int(text[i]), int(offset[i])) for i in range(a, b + 1)}
              for a, b, n in found}
    assert groups == {b"abcdef": {(0, 2), (1, 1)}, b"abcde": {(0, 2), (1, 1), (2, 1)},
                      b"abcd": {(0, 2), (1, 1), (2, 1), (3, 0), (3, 4)}}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    assert simhash.simhash_groups(docs).count() == 0
    assert simhash.without_near_duplicates(docs).columns == docs.columns
    assert exact_dedup.exact_duplicates(docs).count() == 0
    assert repeats.without_repeats(docs).count() == 0
