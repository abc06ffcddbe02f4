"""The corpus queries on a small folder, column by column, and the pipeline on odd tables."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash

import corpus_pipeline
from shopcast.llm import queries, secrets

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(r: random.Random, words: int) -> str:
    return " ".join("".join(r.choices("abcdefgh", k=r.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    """Documents made up for the test, some with keys, junk, insults, copies and shared passages."""
    r = random.Random(31)
    shared, out = prose(r, 100), []
    for i in range(150):
        words = prose(r, r.randint(20, 120)).split()
        if i % 5 == 0:
            words[::6] = ["grumblefop"] * len(words[::6])
        text = " ".join(f"{w}%%%" for w in words) if i % 4 == 0 else " ".join(words)
        out.append(f"{text} {shared if i % 15 == 1 else ''} token={''.join(r.choices('0123456789abcdef', k=30))}"
                   if i % 3 == 0 else text + (shared if i % 15 == 1 else ""))
    return {i: t for i, t in enumerate([*out, out[1], out[1], None, "", "x"])}


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en", "s", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i % 4 != 0), int(i % 5 == 0)) for i in range(150)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    items = [(0, " ".join(texts[2].split()[3:30])), (1, "occurs nowhere at all in these texts")]
    spark.createDataFrame(items, "item_id int, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def by_id(df):
    rows = {r.doc_id: r for r in df.collect()}
    assert len(rows) == df.count()
    return rows


def test_near_duplicates(spark, folder, texts):
    found = by_id(queries.near_duplicate_documents(spark, folder))
    prints = {}
    for i, text in texts.items():
        words = (text or "").split()
        hashes = [xxhash.xxh64_intdigest(" ".join(words[k:k + 4]), 42) for k in range(max(len(words) - 3, 1))] if words else []
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert {i: r.fingerprint for i, r in found.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert found[150].component_id == found[151].component_id == 1 and found[153].component_id == 152


def test_repeated_passages(spark, folder, texts):
    found = by_id(queries.repeated_passages(spark, folder))
    every = Counter(t[i:i + 400] for t in (t or "" for t in texts.values()) for i in range(len(t) - 399))
    for i, text in texts.items():
        gone = {k for j in range(len(text or "") - 399) if every[text[j:j + 400]] > 1 for k in range(j, j + 400)}
        kept = "".join(c for k, c in enumerate(text or "") if k not in gone)
        assert (found[i].n_bytes, found[i].n_removed) == (len(text or ""), len(gone))
        assert found[i].n_spans == sum(k - 1 not in gone for k in gone)
        assert found[i].kept_sha256 == hashlib.sha256(kept.encode()).hexdigest()


@pytest.mark.parametrize(("query", "parts", "held", "label"), [
    (queries.toxic_documents, 5, 0, lambda i: i % 5 == 0), (queries.document_quality, 3, 1, lambda i: i % 4 != 0)])
def test_scores_of_held_out_documents(spark, folder, texts, query, parts, held, label):
    found = by_id(query(spark, folder))
    assert found.keys() == texts.keys()
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % parts == held) for i, r in found.items())
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found.values())
    tested = [i for i in range(150) if found[i].held_out]
    assert sum(found[i].predicted == label(i) for i in tested) >= 0.85 * len(tested)


def test_exact_copies(spark, folder, texts):
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[text or ""].append(i)
    for i, r in by_id(queries.exact_copies(spark, folder)).items():
        group = groups[texts[i] or ""]
        digest = hashlib.sha256((texts[i] or "").encode()).hexdigest()
        assert (r.keep_id, r.group_size, r.kept, r.text_sha256) == (max(group), len(group), i == max(group), digest)


def test_secrets(spark, folder, texts):
    for i, r in by_id(queries.document_secrets(spark, folder)).items():
        base = [f"{k}:{a}:{b}" for k, a, b in secrets.pattern_spans(texts[i] or "")]
        assert r.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert [s for s in r.spans.split(",") if s and not s.startswith("network")] == base
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(b.startswith(k) for b in base) for k in ("assign", "access", "hex"))


def test_layout_of_documents(spark, folder, texts):
    shards = by_id(queries.document_shards(spark, folder))
    assert shards.keys() == texts.keys() and {r.law for r in shards.values()} == {"bytes"}
    assert all(re.fullmatch("[0-9]+", str(r.slot)) and 0 <= r.shard < 24 for r in shards.values())
    pieces = queries.packed_documents(spark, folder).collect()
    assert {r.doc_id for r in pieces} == texts.keys() and "ids" not in pieces[0]
    assert [(r.doc_id, r.item_id) for r in queries.leaked_benchmark_items(spark, folder).collect()] == [(2, 0)]


def test_pipeline_with_repeated_ids_and_null_texts(spark, texts, tmp_path):
    """An id that stands for two texts must not take the other text with it."""
    r = random.Random(4)
    story, other = prose(r, 200), prose(r, 200)
    near = story.upper()
    rows = [(1, story, 1, "a"), (5, near, 2, "b"), (5, other, 3, "c"), (7, None, None, None), (None, prose(r, 90), 4, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, check int, component_id string")
    spark.createDataFrame([(0, "occurs nowhere at all")], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    stages = dict(corpus_pipeline.STAGES)
    for name in ("quality", "exact copies", "benchmark items"):
        left = stages[name](spark, docs, str(tmp_path))
        assert left.columns == docs.columns and left.count() == 5, name
    left = stages["near copies"](spark, docs, str(tmp_path))
    assert left.columns == docs.columns
    assert Counter(x.text for x in left.collect()) == Counter(t for _, t, *_ in rows if t != near)
    assert {x.doc_id for x in stages["packing"](spark, docs, str(tmp_path)).collect()} == {None, 1, 5, 7}
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.filter("false"), str(tmp_path)).count() == 0, name
