"""Toxicity scores from a string-kernel support vector machine.

Two words are alike in the measure of the three-letter subsequences they share. Letters may
be skipped at a price, so an insult with other endings stays close to its plain form. A word
that resembles an insult is also read with letters left out, those that were put in to hide
it. Sentences are compared word by word. The kernel to a few hundred
landmark words (Nystroem's method) turns each sentence into a short vector, on which a
linear machine is trained; a document is as toxic as its worst sentence.

Labels are given per document, though most sentences of a toxic document are harmless. So
training starts from the sentence with the most suspicious word of each toxic document, and
then picks each document's worst sentence anew a few times.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgrid.llm.words import Codes

# Texts per label, and their length in characters, that a machine is trained on.
TRAINING_TEXTS = 1_500
TRAINING_CHARS = 20_000
# Sentences of clean texts that the machine learns from; the threshold is set on all of them.
CLEAN_SENTENCES = 20_000
LANDMARKS = 128
# Share of the toxic texts that a landmark must occur in.
SUPPORT = 0.01
SHARPNESS = 3
ROUNDS = 4
COST = 1.0
# Share of toxic documents that the probabilities assume.
TOXIC_SHARE = 0.3
# Distances of the second and third letter from the one before, and what skipping costs.
STEPS = (((1, 1), 1.0), ((1, 2), 0.6), ((2, 1), 0.6), ((2, 2), 0.36))
BINS = 1 << 16
# Letters that may be left out of a word; the shares of an insult's score from which that is tried, and counts.
PUT_IN = 2
RESEMBLES = 0.1
CERTAIN = 0.6
KNOWN_WORDS = 200_000
STEP = 2048

# Longer sentences, and text without punctuation, are cut: many faint likenesses are no insult.
SENTENCE_WORDS = 10
SENTENCE_END = (".", "!", "?", ":", ";", "\n")
# Deleted wherever they stand in a word: marks between letters are a way to hide an insult.
MARKS = dict.fromkeys(map(ord, string.punctuation + string.whitespace + "\xa0«»„“”‘’…¿¡–—"))


def stem(word: str) -> str:
    return word.lower().translate(MARKS)


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For all words: word number, bin and weight of each three-letter subsequence, by word."""
    letters = np.frombuffer("".join(f"\x02{word}\x03\n" for word in words).encode("utf-32-le", "surrogatepass"), np.uint32)
    owner = np.cumsum(letters == 10) - (letters == 10)
    letters = letters.astype(np.uint64)
    owners, bins, weights = [], [], []
    for (first, second), weight in STEPS:
        count = max(0, len(letters) - first - second)
        last = letters[first + second:]
        inside = (owner[:count] == owner[first + second:]) & (last != 10)
        code = (letters[:count] * np.uint64(0x9E3779B97F4A7C15) + letters[first:first + count] * np.uint64(0xC2B2AE3D27D4EB4F)
                + last * np.uint64(0x165667B19E3779F9))
        code = (code ^ (code >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        owners.append(owner[:count][inside])
        bins.append((code[inside] >> np.uint64(48)).astype(np.int64))
        weights.append(np.full(len(owners[-1]), weight, np.float32))
    owners, bins, weights = (np.concatenate(x) for x in (owners, bins, weights))
    order = np.argsort(owners, kind="stable")
    return owners[order], bins[order], weights[order]


@dataclass(frozen=True)
class Landmarks:
    """Landmark words by subsequence: those in bin ``b`` are entries ``first[b]`` to ``first[b + 1]``."""

    size: int
    first: np.ndarray
    landmark: np.ndarray
    weight: np.ndarray
    whiten: np.ndarray

    @classmethod
    def of(cls, words: list[str]) -> Landmarks:
        owners, bins, weights = subsequences(words)
        weights = weights / np.sqrt(np.bincount(owners, weights ** 2, len(words)))[owners]
        order = np.argsort(bins, kind="stable")
        first = np.searchsorted(bins[order], np.arange(BINS + 1))
        plain = cls(len(words), first, owners[order], weights[order], np.eye(len(words)))
        values, vectors = np.linalg.eigh(plain.map(words))
        scale = np.where(values > 1e-6, 1 / np.sqrt(np.maximum(values, 1e-6)), 0)
        return cls(len(words), first, owners[order], weights[order], vectors * scale @ vectors.T)

    def map(self, words: list[str]) -> np.ndarray:
        """Each word in the coordinates the machine works in."""
        return np.concatenate([(self._kernel(words[at:at + STEP]) @ self.whiten).astype(np.float32)
                               for at in range(0, len(words), STEP)])

    def scores(self, words: list[str], weights: np.ndarray) -> np.ndarray:
        """Each word's coordinates times ``weights``, without working out the coordinates."""
        alphas = self.whiten @ weights
        return np.concatenate([np.empty(0), *(self._kernel(words[at:at + STEP]) @ alphas
                                              for at in range(0, len(words), STEP))])

    def best_scores(self, words: list[str], weights: np.ndarray, insult: float) -> np.ndarray:
        """As ``scores``, with words read anew that resemble an insult, whose own score is ``insult``.

        Up to ``PUT_IN`` letters are left out, each time the one without which the word scores
        highest. What is left counts if it is as good as an insult. Long words resemble nothing short.
        """
        found = self.scores(words, weights)
        readings = [(i, words[i], found[i]) for i in np.flatnonzero(found >= RESEMBLES * insult)]
        for _ in range(PUT_IN):
            shorter = [(i, word[:k] + word[k + 1:]) for i, word, score in readings if score < insult for k in range(len(word))]
            best: dict[int, tuple[int, str, float]] = {}
            for (i, word), score in zip(shorter, self.scores([word for _, word in shorter], weights).tolist(), strict=True):
                if i not in best or score > best[i][2]:
                    best[i] = (i, word, score)
            readings = list(best.values())
            for i, _, score in readings:
                if score >= CERTAIN * insult:
                    found[i] = max(found[i], score)
        return found

    def _kernel(self, words: list[str]) -> np.ndarray:
        owners, bins, weights = subsequences(words)
        length = np.sqrt(np.maximum(np.bincount(owners, weights ** 2, len(words)), 1e-9))
        first = self.first[bins]
        counts = self.first[bins + 1] - first
        entries = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(int(counts.sum()))
        shared = self.weight[entries] * np.repeat(weights / length[owners], counts)
        places = np.repeat(owners * self.size, counts) + self.landmark[entries]
        return np.bincount(places, shared, len(words) * self.size).reshape(len(words), self.size) ** SHARPNESS


@dataclass(frozen=True)
class ToxicityModel:
    landmarks: Landmarks
    weights: np.ndarray
    bias: float
    slope: float
    offset: float
    insult: float

    def word_scores(self, words: list[str]) -> np.ndarray:
        return self.landmarks.best_scores(words, self.weights, self.insult)

    def probability(self, worst: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * worst + self.offset, -30, 30)))


def sentences(text: str, known: dict[str, str]) -> list[list[str]]:
    """The words of each sentence; ``known`` keeps one copy of every word."""
    found: list[list[str]] = [[]]
    for line in text.split("\n"):
        for word in line.split():
            if plain := stem(word):
                found[-1].append(known.setdefault(plain, plain))
            if found[-1] and (word.endswith(SENTENCE_END) or len(found[-1]) == SENTENCE_WORDS):
                found.append([])
        if found[-1]:
            found.append([])
    return [sentence for sentence in found if sentence]


def _suspicious(toxic: list, clean: list, landmarks: int) -> dict[str, float]:
    """The words whose subsequences toxic texts have more often than clean ones, with that measure."""
    counts: dict[str, list[int]] = {}
    for label, texts in ((1, toxic), (0, clean)):
        for text in texts:
            for word in {word for sentence in text for word in sentence}:
                counts.setdefault(word, [0, 0])[label] += 1
    words = list(counts)
    uses = np.array([counts[word] for word in words], float)
    steps = range(0, len(words), STEP)
    share = np.full((2, BINS), 0.5)
    for at in steps:
        owners, bins, _ = subsequences(words[at:at + STEP])
        for label in (0, 1):
            share[label] += np.bincount(bins, uses[at + owners, label], BINS)
    odds = np.log(share[1] / share[0] * (len(clean) + 1) / (len(toxic) + 1))
    measure = 0.5 * np.log((uses[:, 1] + 0.5) / (uses[:, 0] + 0.5) * (len(clean) + 1) / (len(toxic) + 1))
    for at in steps:
        owners, bins, _ = subsequences(words[at:at + STEP])
        mean = np.bincount(owners, odds[bins]) / np.maximum(np.bincount(owners), 1)
        measure[at:at + len(mean)] += mean
    # Some labels are wrong: what few toxic texts have is no sign of an insult.
    common = uses[:, 1] >= SUPPORT * len(toxic)
    measure = np.where(common, measure, measure - measure.max() - 1)
    best = np.argsort(-measure, kind="stable")[:min(landmarks, max(1, int(common.sum())))]
    return {words[i]: float(measure[i]) for i in best}


def _machine(rows: np.ndarray, signs: np.ndarray, cost: float) -> np.ndarray:
    """Weights and bias of a linear machine with squared hinge loss, by Newton's method."""
    rows = np.hstack([rows, np.ones((len(rows), 1), rows.dtype)])
    # Both labels count alike, however many sentences each has.
    share = (np.where(signs > 0, 0.5 / max(1, (signs > 0).sum()), 0.5 / max(1, (signs < 0).sum())) * cost * 1000).astype(np.float32)
    weights = np.zeros(rows.shape[1])
    for _ in range(30):
        short = signs * (rows @ weights.astype(np.float32)) < 1
        inner, s = rows[short], share[short]
        step = np.linalg.solve(inner.T @ (inner * s[:, None]) + np.eye(len(weights)),
                               inner.T @ (s * signs[short]).astype(np.float32))
        if np.allclose(step, weights, atol=1e-6):
            break
        weights = step
    return weights


def _calibrate(worst: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through the texts' scores; toxic texts weigh ``TOXIC_SHARE``."""
    share = np.where(labels > 0, TOXIC_SHARE / labels.sum(), (1 - TOXIC_SHARE) / (1 - labels).sum())
    rows, curve = np.column_stack([worst, np.ones(len(worst))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ curve, -30, 30)))
        slack = 1e-3 * np.eye(2)
        curve += np.linalg.solve(rows.T @ (rows * (share * p * (1 - p))[:, None]) + slack,
                                 rows.T @ (share * (labels - p)) - slack @ curve)
    return float(curve[0]), float(curve[1])


def train(toxic_texts: list[str], clean_texts: list[str], landmarks: int = LANDMARKS) -> ToxicityModel:
    """A model from texts of either label; without both, it scores every text 0."""
    known: dict[str, str] = {}
    toxic, clean = ([found for text in texts if (found := sentences(text, known))]
                    for texts in (toxic_texts, clean_texts))
    if not toxic or not clean:
        return ToxicityModel(Landmarks.of(["none"]), np.zeros(1, np.float32), 0.0, 0.0, -30.0, np.inf)
    suspicious = _suspicious(toxic, clean, landmarks)
    marks = Landmarks.of(list(suspicious))

    def number(found: list) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The distinct words of some sentences, their numbers in order, and where each sentence begins."""
        numbers: dict[str, int] = {}
        words = np.array([numbers.setdefault(word, len(numbers)) for sentence in found for word in sentence])
        return list(numbers), words, np.cumsum([0, *map(len, found[:-1])])

    def vectors(found: list) -> np.ndarray:
        """A row for each sentence."""
        rows = np.empty((len(found), marks.size), np.float32)
        for at in range(0, len(found), STEP):
            distinct, words, first = number(found[at:at + STEP])
            rows[at:at + STEP] = np.add.reduceat(marks.map(distinct)[words], first)
        return rows

    def peaks(texts: list, weights: np.ndarray) -> Iterator[float]:
        """The highest sentence score of each text."""
        for at in range(0, len(texts), 50):
            some = texts[at:at + 50]
            distinct, words, first = number([sentence for text in some for sentence in text])
            scores = np.add.reduceat(marks.best_scores(distinct, weights, insult)[words], first)
            yield from np.maximum.reduceat(scores, np.cumsum([0, *map(len, some[:-1])]))

    toxic_rows = vectors([sentence for text in toxic for sentence in text])
    toxic_owner = np.repeat(np.arange(len(toxic)), [len(text) for text in toxic])
    clean_sentences = [sentence for text in clean for sentence in text]
    contrast = vectors(clean_sentences[::max(1, len(clean_sentences) // CLEAN_SENTENCES)])
    score = np.array([max(suspicious.get(word, 0.0) for word in sentence) for text in toxic for sentence in text])
    for _ in range(ROUNDS):
        order = np.lexsort((-score, toxic_owner))
        worst = order[np.flatnonzero(np.diff(toxic_owner[order], prepend=-1))]
        rows = np.vstack([toxic_rows[worst], contrast])
        weights = _machine(rows, np.repeat([1.0, -1.0], [len(worst), len(contrast)]), COST)
        score = toxic_rows @ weights[:-1].astype(np.float32)
    insult = float(marks.scores(list(suspicious), weights[:-1]).max())
    worst_scores = np.fromiter(chain(peaks(toxic, weights[:-1]), peaks(clean, weights[:-1])), float)
    slope, offset = _calibrate(worst_scores, np.repeat([1.0, 0.0], [len(toxic), len(clean)]))
    return ToxicityModel(marks, weights[:-1].astype(np.float32), float(weights[-1]), slope, offset, insult)


def train_on(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
             label_column: str = "toxic", texts: int = TRAINING_TEXTS) -> ToxicityModel:
    """Train on at most ``texts`` documents of each label (0 or 1), drawn uniformly by id.

    Documents without text, or of more than ``TRAINING_CHARS`` characters, teach nothing.
    """
    doc_id = F.col(id_column)
    drawn = [labels.filter((F.col(label_column) == label) & doc_id.isNotNull()).select(doc_id.alias("drawn_id")).distinct()
             .orderBy(F.xxhash64("drawn_id"), "drawn_id").limit(texts).withColumn("label", F.lit(label)) for label in (1, 0)]
    # Twice ``texts`` ids at most go to every task, and no other text leaves it.
    rows = (documents.select(doc_id.alias("text_id"), F.col(text_column).alias("words"))
            .join(F.broadcast(drawn[0].union(drawn[1])), F.col("text_id") == F.col("drawn_id"))
            .filter(F.length("words").between(1, TRAINING_CHARS))
            .groupBy("text_id", "label").agg(F.min("words").alias("words")).orderBy("text_id").collect())
    return train(*([row.words for row in rows if row.label == label] for label in (1, 0)))


class _Scorer:
    """Scores texts, keeping the scores of words already met."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        self._forget()

    def _forget(self) -> None:
        self.codes = Codes()
        self.stems: dict[str, float] = {"": 0.0}
        self.scores, self.ends, self.counts = np.empty(0), np.empty(0, bool), np.empty(0, bool)

    def _learn(self) -> None:
        new, self.codes.new = self.codes.new, []
        plain = list(map(stem, new))
        unknown = list(set(plain).difference(self.stems))
        self.stems.update(zip(unknown, self.model.word_scores(unknown).tolist(), strict=True))
        self.scores = np.concatenate([self.scores, [self.stems[word] for word in plain]])
        self.ends = np.concatenate([self.ends, np.array([word.endswith(SENTENCE_END) for word in new], bool)])
        self.counts = np.concatenate([self.counts, np.array([bool(word) for word in plain], bool)])

    def worst(self, texts: list[str]) -> np.ndarray:
        """The highest score of the ``sentences`` of each text; a text without words has 0."""
        if len(self.codes) > KNOWN_WORDS:
            self._forget()
        # A mark that stands alone is no word and ends a sentence, as a line does.
        split = (text.replace("\n", " . ").split() for text in texts)
        found = [np.fromiter(map(self.codes.__getitem__, words), np.int32, len(words)) for words in split]
        self._learn()
        worst = np.zeros(len(texts))
        for i, codes in enumerate(found):
            counts = self.counts[codes]
            words = codes[counts]
            if len(words):
                # The number of words before each one, and before its sentence.
                before = np.cumsum(counts) - counts
                sentence = np.maximum.accumulate(np.where(np.concatenate(([True], self.ends[codes[:-1]])), before, 0))
                first = np.flatnonzero((before - sentence)[counts] % SENTENCE_WORDS == 0)
                worst[i] = np.add.reduceat(self.scores[words], first).max()
        return worst


def score_texts(text_column: str, model: ToxicityModel):
    """A column with the probability, 0 to 1, that a text is toxic; null and empty texts get 0."""

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = _Scorer(model)
        for batch in batches:
            found = []
            for at in range(0, len(batch), 256):
                texts = [text or "" for text in batch[at:at + 256].to_pylist()]
                filled = np.array([bool(text.strip()) for text in texts], bool)
                found.append(np.where(filled, model.probability(scorer.worst(texts)), 0.0))
            yield pa.array(np.concatenate(found) if found else [], pa.float64())

    return F.arrow_udf(score, "double")(text_column)


def judge_toxicity(documents: DataFrame, model: ToxicityModel, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """One row per document: doc_id, score and predicted (1 if the score is at least 0.5).

    Repeated rows and null ids each keep their row; an empty table gives no rows; further
    columns are ignored.
    """
    return (documents.select(F.col(id_column).alias("doc_id"), score_texts(text_column, model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
