"""Language of each text from hyperdimensional profiles.

Every letter has a random vector of ones and minus ones. A letter and its two neighbours,
their vectors rotated by place and multiplied, make a vector that is nearly at right angles
to all others. The vectors of a text's letters are added up to its profile, the profiles of
a language's texts to the language's prototype, and a text has the language whose prototype
its profile forms the highest cosine with.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 1024
SEED = 20240611
UNKNOWN = "und"
# A profile counts in its prototype with this length, whole numbers being summed alike in any order.
PROFILE_LENGTH = 10_000
# Characters and distinct letter groups that are worked on at once.
STEP_CHARS = 400_000
STEP_GRAMS = 8_192


@cache
def _is_letter() -> np.ndarray:
    """Whether each Unicode code point is a letter."""
    return np.fromiter((chr(code).isalpha() for code in range(0x110000)), bool, 0x110000)


@cache
def letter_vector(code: int) -> np.ndarray:
    """The random vector of a code point; 0 stands for everything between words."""
    return np.random.default_rng((SEED, code)).choice(np.array([-1, 1], np.int8), DIMENSIONS)


def _grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For every letter of the texts, with its neighbours as one number: the text's place and that number."""
    codes = np.frombuffer(("\n" + "\n".join(texts) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(_is_letter()[codes], codes, 0).astype(np.uint64)
    letters = np.flatnonzero(codes)
    ends = np.cumsum([len(text) + 1 for text in texts])
    grams = codes[letters - 1] << np.uint64(42) | codes[letters] << np.uint64(21) | codes[letters + 1]
    return np.searchsorted(ends, letters, "left"), grams


def _gram_vectors(grams: np.ndarray) -> np.ndarray:
    bound = np.ones((len(grams), DIMENSIONS), np.int8)
    for place, shift in enumerate((42, 21, 0)):
        alphabet, letters = np.unique(grams >> np.uint64(shift) & np.uint64(0x1FFFFF), return_inverse=True)
        bound *= np.array([np.roll(letter_vector(int(code)), place) for code in alphabet])[letters]
    return bound


def profiles(texts: list[str]) -> np.ndarray:
    """One profile per text; a text without letters has nothing but zeros."""
    owners, grams = _grams([text.lower() for text in texts])
    distinct, grams = np.unique(grams, return_inverse=True)
    found = np.zeros((len(texts), DIMENSIONS))
    order = np.argsort(grams, kind="stable") if len(distinct) > STEP_GRAMS else slice(None)
    owners, grams = owners[order], grams[order]
    for at in range(0, len(distinct), STEP_GRAMS):
        some = distinct[at:at + STEP_GRAMS]
        inside = slice(*np.searchsorted(grams, (at, at + len(some)))) if len(distinct) > STEP_GRAMS else slice(None)
        counts = np.bincount(owners[inside] * len(some) + grams[inside] - at, minlength=len(texts) * len(some))
        found += counts.reshape(len(texts), len(some)).astype(np.float32) @ _gram_vectors(some).astype(np.float32)
    return found


def _in_steps(texts: list[str]) -> Iterator[tuple[int, list[str]]]:
    """Successive texts of about ``STEP_CHARS`` characters together, with the first one's place."""
    first, chars = 0, 0
    for place, text in enumerate(texts):
        chars += len(text)
        if chars >= STEP_CHARS or place == len(texts) - 1:
            yield first, texts[first:place + 1]
            first, chars = place + 1, 0


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.sqrt((rows ** 2).sum(axis=-1, keepdims=True)), 1e-9)


@dataclass(frozen=True)
class LanguageModel:
    """Languages and their prototypes, each of length one."""

    languages: list[str]
    prototypes: np.ndarray

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The language of each text, and the cosine with its prototype (0 where that is negative)."""
        found = profiles(texts)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        cosines = _unit(found) @ self.prototypes.T
        best = cosines.argmax(axis=1)
        known = found.any(axis=1)
        names = [self.languages[i] if there else UNKNOWN for i, there in zip(best, known, strict=True)]
        return names, np.where(known, np.clip(cosines.max(axis=1), 0, 1), 0.0)


def _bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        languages = np.array(batch.column("language").to_pylist(), object)
        for first, texts in _in_steps(batch.column("words").to_pylist()):
            rows = np.rint(PROFILE_LENGTH * _unit(profiles(texts))).astype(np.int64)
            own = languages[first:first + len(texts)]
            for language in set(own):
                sums[language] = sums.get(language, 0) + rows[own == language].sum(axis=0)
    yield pa.RecordBatch.from_pydict({"language": pa.array(list(sums), pa.string()),
                                      "profile": pa.array(list(sums.values()), pa.list_(pa.int64()))})


def learn_languages(documents: DataFrame, text_column: str = "text", lang_column: str = "lang") -> LanguageModel:
    """Prototypes from all documents with a text and a language; each document counts alike.

    A task sends one profile per language. Without such documents every text is ``und``.
    """
    known = documents.select(F.col(lang_column).alias("language"), F.col(text_column).alias("words")).dropna()
    sums = (known.mapInArrow(_bundle, "language string, profile array<bigint>")
            .select("language", F.posexplode("profile").alias("place", "value"))
            .groupBy("language", "place").agg(F.sum("value").alias("value"))
            .groupBy("language").agg(F.sort_array(F.collect_list(F.struct("place", "value"))).alias("profile"))
            .orderBy("language").collect())
    prototypes = np.array([[entry.value for entry in row.profile] for row in sums], float).reshape(-1, DIMENSIONS)
    return LanguageModel([row.language for row in sums], _unit(prototypes))


def predict_languages(documents: DataFrame, model: LanguageModel, id_column: str = "doc_id",
                      text_column: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per document: doc_id, the columns ``keep``, lang_pred and score, the cosine from 0 to 1.

    Null texts and texts without a letter are ``und`` with score 0; languages that tie give
    the first by name. Repeated rows and null ids each keep their row; an empty table gives no
    rows; further columns are ignored.
    """

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            names, scores = [], [np.empty(0)]
            for _, texts in _in_steps([text or "" for text in batch.to_pylist()]):
                some, cosines = model.predict(texts)
                names += some
                scores.append(cosines)
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.concatenate(scores))],
                                             ["lang_pred", "score"])

    found = F.arrow_udf(predict, "struct<lang_pred:string,score:double>")(text_column)
    return (documents.select(F.col(id_column).alias("doc_id"), *keep, found.alias("_found"))
            .select("doc_id", *keep, "_found.lang_pred", "_found.score"))
