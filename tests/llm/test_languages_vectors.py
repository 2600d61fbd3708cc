"""Language profiles by held-out texts; vector codes and whitening against plain numpy.

All texts and vectors here are made up for the tests.
"""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketgrid.llm import languages, vector_codes, whitening
from marketgrid.llm.vectors import usable_vectors

SYLLABLES = {"aa": ["ki", "to", "na", "mu", "re", "so"], "bb": ["sch", "ver", "eit", "ung", "ich", "en"],
             "cc": ["привет", "мир", "ло", "ка", "де", "ни"]}
VECTORS = "vec_id bigint, embedding array<float>, label int, code string, place int, found int"


def words(language, seed, count):
    rng = random.Random(f"{language} {seed}")
    return " ".join("".join(rng.choice(SYLLABLES[language]) for _ in range(rng.randint(1, 4))) for _ in range(count))


@pytest.fixture()
def model(spark):
    rows = [(i, words(language, i, 60), language) for language in SYLLABLES for i in range(15)]
    rows += [(900, None, "aa"), (901, words("aa", 1, 9), None), (902, "", "zz")]
    return languages.learn_languages(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))


def test_languages_of_texts_never_seen(documents, model):
    rows = [(100 * n + i, words(language, f"new {i}", 12)) for n, language in enumerate(SYLLABLES) for i in range(20)]
    found = {row.doc_id: row for row in languages.predict_languages(documents(*rows), model).collect()}
    assert all(found[100 * n + i].lang_pred == language for n, language in enumerate(SYLLABLES) for i in range(20))
    assert all(0 < row.score <= 1 for row in found.values())


def test_language_of_odd_rows(documents, model):
    long = words("bb", "long", 60) + " "
    odd = [(None, None), (1, None), (2, ""), (3, "12 345 -- 7!\n"), (4, "KITO"), (4, "KITO"), (None, "kito"),
           (5, long * 8000), (6, "\x00 😀 漢字")]
    rows = languages.predict_languages(documents(*odd), model).collect()
    assert len(rows) == len(odd)
    found = {row.doc_id: (row.lang_pred, row.score) for row in rows if row.doc_id is not None}
    assert found[1] == found[2] == found[3] == ("und", 0.0)
    assert found[4][0] == "aa" and found[5][0] == "bb" and 0 <= found[6][1] <= 1
    assert languages.predict_languages(documents(), model).count() == 0


def test_without_known_languages_every_text_is_undetermined(documents):
    table = documents((1, "some words"))
    found = languages.predict_languages(table, languages.learn_languages(table.filter("lang is null"))).first()
    assert (found.lang_pred, found.score) == ("und", 0.0)


def test_profile_is_the_sum_of_bound_letters():
    letter = languages.letter_vector
    bound = (letter(0).astype(int) * np.roll(letter(ord("b")), 1) * np.roll(letter(ord("a")), 2)
             + letter(ord("b")).astype(int) * np.roll(letter(ord("a")), 1) * np.roll(letter(0), 2))
    for text in ("Ba", "  ba!", "1ba2"):
        assert (languages.profiles([text, "x"])[0] == bound).all()
    # Texts with very many different letter groups are worked on in several steps.
    mixed = "".join(map(chr, range(0x4E00, 0x4E00 + 9000)))
    assert (languages.profiles([mixed, "Ba"])[1] == bound).all()
    assert np.allclose(languages.profiles([mixed])[0], languages.profiles(["Ba", mixed])[1])


@pytest.fixture()
def vectors(spark):
    """Makes a table of vectors, with further columns whose names the operators use inside."""

    def make(rows):
        return spark.createDataFrame([(vec_id, vector, label, "own", 1, 2) for vec_id, vector, label in rows], VECTORS)

    return make


def made_vectors(count, length=8, seed=1):
    rng = np.random.default_rng(seed)
    # Few different values, so that distances tie often; some vectors repeat.
    found = (rng.integers(-6, 7, (count, length)) / 64 + rng.integers(0, 2, (count, 1)) / 4).astype(np.float32)
    found[count // 2:count // 2 + 9] = found[0]
    return found


ODD_VECTORS = [(-5, None, 1), (-4, [], 1), (-3, [0.5] * 7 + [None], 1), (-2, [0.5] * 7 + [float("nan")], 2),
               (-1, [0.5] * 7 + [float("-inf")], None), (-9, [0.1, 0.2], 1)]


def plain_codes(rows, parts, rounds, entries=256):
    """Codes, errors and codebooks of rows of numbers in order of their ids, by comparing with every entry."""
    numbers = np.floor(1024 * rows.astype(float)).astype(int)
    pieces = np.split(numbers, parts, axis=1)
    books = [piece[:entries].copy() for piece in pieces]
    for last in [False] * rounds + [True]:
        distances = [((piece[:, None] - book[None]) ** 2).sum(-1) for piece, book in zip(pieces, books, strict=True)]
        codes = [distance.argmin(1) for distance in distances]
        if last:
            return np.column_stack(codes), sum(distance.min(1) for distance in distances), books
        for piece, code, book in zip(pieces, codes, books, strict=True):
            for entry in set(code.tolist()):
                own = piece[code == entry]
                book[entry] = own.sum(0) // len(own)


def test_codes_equal_comparison_with_every_entry(vectors):
    rows = made_vectors(700)
    table = vectors([(i, row.tolist(), i % 3 or None) for i, row in enumerate(rows)] + ODD_VECTORS).repartition(5)
    coded, books = vector_codes.compress(table)
    codes, errors, plain = plain_codes(rows, 4, 4)
    found = {row.vec_id: row for row in coded.collect()}
    assert sorted(found) == list(range(700))
    assert all(found[i].code == bytes(codes[i].tolist()).hex() and found[i].error == errors[i] for i in range(700))
    for label in (None, 1, 2):
        own = [i for i in range(700) if (i % 3 or None) == label]
        assert {found[i].label_error for i in own} == {sum(errors[own])}
    assert books.sha256() == hashlib.sha256(
        ",".join(str(x) for book in plain for entry in book for x in entry).encode()).hexdigest()


def test_search_equals_comparison_with_every_entry():
    rng = np.random.default_rng(5)
    for size, spread in ((1, 5), (40, 3), (256, 2000), (300, 30_000_000)):
        entries, parts = rng.integers(-spread, spread, (size, 5)), rng.integers(-spread, spread, (800, 5))
        # Sums far apart, so that the search stops early.
        entries[::2] += spread
        distances = ((parts[:, None] - entries[None]) ** 2).sum(-1)
        places, nearest = vector_codes.EqualAverageSearch(entries).nearest(parts)
        assert (places == distances.argmin(1)).all() and (nearest == distances.min(1)).all()


def test_codes_of_few_or_no_vectors(vectors):
    coded, _ = vector_codes.compress(vectors([(7, [0.5] * 8, 1), (7, [0.5] * 8, 1), *ODD_VECTORS]))
    assert [tuple(row[c] for c in ("vec_id", "code", "error", "label_error")) for row in coded.collect()] == [(7, "00000000", 0, 0)] * 2
    coded, books = vector_codes.compress(vectors(ODD_VECTORS[:2]))
    assert coded.count() == 0 and not len(books.parts[0])


def test_cross_products_are_exact():
    rng = np.random.default_rng(3)
    for largest in (1, 3000, 2**25):
        rows = rng.integers(-largest, largest + 1, (5000, 3))
        plain = rows.astype(object)
        assert (whitening.cross_products(rows) == np.triu(plain.T @ plain)).all()


def test_whitening_equals_plain_eigenvectors(vectors):
    rows = np.random.default_rng(2).normal(0, [0.9, 0.5, 0.3, 0.2, 0.1], (600, 5)).astype(np.float32)
    turned = whitening.whiten(vectors([(i, row.tolist(), 1) for i, row in enumerate(rows)] + [(-1, [None] * 5, 1)]), 3)
    x = np.floor(1024 * rows.astype(float)).astype(int) + 100_000
    variances, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    found = turned.orderBy("component", "vec_id").collect()
    assert len(found) == 1800
    for component in (1, 2, 3):
        own = found[600 * (component - 1):600 * component]
        plain = (x - x.mean(0)) @ axes[:, -component] / np.sqrt(variances[-component])
        got = np.array([row.whitened for row in own])
        assert np.allclose(got, plain * np.sign(got @ plain), atol=1e-8)
        assert own[0].explained == pytest.approx(variances[-component] / variances.sum())
    big = [[int(v) for v in row] for row in x]
    sums = [sum(column) for column in zip(*big, strict=True)]
    assert [int(row.deviation) for row in found[:600]] == [sum((600 * v - s) ** 2 for v, s in zip(row, sums, strict=True))
                                                           for row in big]
    assert found[0].n == 600 and found[0].identity_error < 1e-9


def test_whitening_of_vectors_that_vary_little(vectors):
    assert whitening.whiten(vectors(ODD_VECTORS[:2])).count() == 0
    assert whitening.whiten(vectors([(1, [0.5, 0.5], 1), (1, [0.5, 0.5], 1)])).count() == 0
    line = [(i, [i / 8, -i / 8, 0.25], None) for i in range(5)]
    turned = whitening.whiten(vectors(line)).collect()
    assert {row.component for row in turned} == {1} and len(turned) == 5
    assert turned[0].explained == pytest.approx(1)


def test_vectors_that_cannot_be_used(vectors):
    rows, length = usable_vectors(vectors([(1, [0.5] * 8, 1), *ODD_VECTORS]), "embedding")
    assert (length, [row.vec_id for row in rows.collect()]) == (8, [1])
    assert rows.select(F.size("embedding")).first()[0] == 8
