"""SentencePiece tokens, phrases and whitened vectors, each against a plain version of the same."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from shopcast.llm import phrases, piece_tokens, queries, whitening


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_VOCABULARY)


@pytest.fixture(scope="module")
def vocabulary(model_path):
    return piece_tokens.PieceVocabulary(model_path)


def test_ids_and_texts_equal_the_library(vocabulary, model_path):
    library = SentencePieceProcessor(model_file=model_path)
    chance = random.Random(3)
    pieces = [library.id_to_piece(i).replace("▁", " ") for i in range(259, 32000)]
    texts = ["", " ", "   ", "a\r\n\tb ", "é▁b①", "　x\x00", "<s>hi</s>", "a" * 5000, "ab" * 999, " " * 100 + "a",
             "".join(chance.choices("etaoinshrdlu", k=20000))]
    texts += ["".join(chance.choices("ab cder\n▁1é①", k=chance.randint(0, 60))) for _ in range(2000)]
    texts += ["".join(chance.choices(pieces, k=chance.randint(0, 40))) for _ in range(2000)]
    ids = [np.frombuffer(i, np.int32).tolist() for i in vocabulary.encode([t.encode() for t in texts])]
    assert ids == library.encode(texts)


def test_tokens_of_documents_and_back(spark, vocabulary, model_path):
    library = SentencePieceProcessor(model_file=model_path)
    texts = ["Two words", None, "", "Two words", "late\n\nlines  é①"]
    docs = spark.createDataFrame([(i if i else None, t, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, ids string")
    tokens = piece_tokens.encoded(docs, vocabulary)
    rows = sorted(piece_tokens.decoded(tokens, vocabulary).collect(), key=lambda r: r.id or 0)
    assert [r.id for r in rows] == [None, 1, 2, 3, 4]
    assert [r.ids for r in rows] == [library.encode(t or "") for t in texts]
    assert [r.text for r in rows] == [library.decode(library.encode(t or "")) for t in texts]
    assert piece_tokens.encoded(docs.limit(0), vocabulary).count() == 0


def test_bytes_that_form_no_character_are_marked(spark, vocabulary, model_path):
    library = SentencePieceProcessor(model_file=model_path)
    lists = [[3 + 0xC3, 3 + 0x28, 3 + 0xE2, 3 + 0x82, 278], [1, 278, 2], [0], []]
    rows = piece_tokens.decoded(spark.createDataFrame(list(enumerate(lists)), "id long, ids array<int>"), vocabulary)
    assert [r.text for r in sorted(rows.collect())] == [library.decode(i) for i in lists]


def plain_collocations(rows, least, longest=5, top=2000):
    counts, words_of, found = defaultdict(Counter), Counter(), []
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            words_of[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(zip(*[words[i:] for i in range(size)]))
    for lang, every in counts.items():
        frequent = {p: a for p, a in every.items() if a >= least}
        covered = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                   if j - i < len(p) and a >= frequent[p[i:j]]}
        scored = []
        for p, a in frequent.items():
            if len(p) > 1 and p not in covered:
                parts = [(frequent[p[:k]], frequent[p[k:]]) for k in range(1, len(p))]
                score, _, l, r = min((1000 * a * words_of[lang] // (l * r), k, l, r) for k, (l, r) in enumerate(parts))
                scored.append((" ".join(p), a, l, r, words_of[lang], score))
        scored.sort(key=lambda s: (-s[-1], -s[1], s[0].encode()))
        found += [(lang, rank, *row) for rank, row in enumerate(scored[:top], 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def phrase_rows():
    chance = random.Random(5)
    rows = [(" ".join(chance.choices(["New", "york", "the", "of", "é", "end.", "a,b", "\t", "x\ny"], k=chance.randint(0, 30))),
             chance.choice(["en", "en", "de", None, "und"])) for _ in range(400)]
    return rows + [(None, "en"), ("", None)] + [("Same text comes again and again", "en")] * 30


def test_phrases_equal_brute_force(spark, phrase_rows, monkeypatch):
    monkeypatch.setattr(phrases, "PORTION", 300)
    docs = spark.createDataFrame([(*r, 1) for r in phrase_rows], "text string, lang string, seen int")
    found = sorted(map(tuple, phrases.collocations(docs, least=20, top=40).collect()))
    assert found == plain_collocations(phrase_rows, 20, top=40)
    assert any(r[2] == "same text comes again and" for r in found)
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_words_that_share_a_hash_stay_apart():
    portion = phrases.Portion([b"one two one. three"], ["en"])
    portion.word_hashes = np.zeros(4, np.uint64)
    a, b, c, d = portion.word_numbers()
    assert a == c and len({a, b, d}) == 3


def test_fingerprints_do_not_depend_on_the_place():
    portion = phrases.Portion([b"x a  b c", b"a b\tc a b. c"], ["en", "en"])
    found, together = portion.fingerprints(3)
    assert found[1] == found[4] and together.tolist() == [True, True, False, False, True, True, True, False][:len(found)]


def plain_whitening(vectors, count=16):
    x = np.floor(64 * np.array(vectors, float)).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:count], axes[:, ::-1][:, :count]
    return n, np.square(n * x - sums).sum(axis=1), (x - sums / n) @ axes / np.sqrt(values), values / np.trace(centred.T @ centred / n)


def test_whitened_vectors_equal_a_dense_solution(spark):
    chance = np.random.default_rng(1)
    vectors = (chance.standard_normal((300, 24)) * np.linspace(2, 0.5, 24) + 5).tolist()
    vectors += vectors[:50]
    bad = [None, [], [None] * 24, [float("nan")] * 24, [float("inf"), *[0.0] * 23]]
    rows = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors + bad)], "vec_id long, embedding array<double>, n string")
    found = sorted(whitening.whitened(rows).collect())
    n, deviation, whitened, explained = plain_whitening(vectors)
    assert len(found) == 16 * len(vectors) and {r.n for r in found} == {n}
    assert [r.deviation for r in found[::16]] == deviation.tolist()
    mine = np.array([r.whitened for r in found]).reshape(-1, 16)
    np.testing.assert_allclose(mine * np.sign(mine[0] * whitened[0]), whitened, atol=1e-9)
    np.testing.assert_allclose([r.explained for r in found[:16]], explained, rtol=1e-10)
    assert found[0].identity_error < 1e-12


def test_whitening_of_few_or_uneven_vectors(spark):
    def rows(vectors):
        return spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")

    assert whitening.whitened(rows([[1.0, 2.0]] * 3)).count() == 0
    assert whitening.whitened(rows([[1.0, 2.0]]).limit(0)).count() == 0
    assert {r.component for r in whitening.whitened(rows([[1.0, 2.0], [2.0, 4.0], [3.0, 6.0]])).collect()} == {1}
    with pytest.raises(ValueError, match="between 1 and 2"):
        whitening.whitened(rows([[1.0, 2.0], [2.0]]))


@pytest.mark.parametrize("times_apart", [1.0, 1e-3])
def test_eigenpairs_without_a_matrix(times_apart):
    chance = np.random.default_rng(2)
    axes = np.linalg.qr(chance.standard_normal((200, 200)))[0]
    true = np.sort(np.concatenate([[9, 9, 5, 5 * (1 - 1e-6 * times_apart)], chance.random(196)]))[::-1]
    values, vectors = whitening.largest_eigenpairs(lambda x: (axes * true) @ (axes.T @ x), 200, 6)
    np.testing.assert_allclose(values, true[:6], rtol=1e-12)
    np.testing.assert_allclose((axes * true) @ (axes.T @ vectors), values * vectors, atol=1e-11)


def test_query_results_have_their_digests(spark, data_root, monkeypatch):
    folder = f"{data_root}/odd"
    documents = spark.read.parquet(f"{folder}/documents.parquet").count()
    tokens = queries.document_tokens(spark, folder)
    assert tokens.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"] and tokens.count() == documents
    assert queries.common_phrases(spark, folder).columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert queries.whitened_embeddings(spark, folder).columns[:5] == ["vec_id", "component", "n", "deviation", "whitened"]
