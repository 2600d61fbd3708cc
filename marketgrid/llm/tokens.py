"""Token ids of whole texts, with each distinct word encoded once.

For tokenizers that drop white space and never join characters across it, the ids of a
text are the ids of its words in a row. Words repeat, so a task keeps the ids of the
words it has met.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache
from itertools import chain

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from marketgrid.llm.words import Codes

TOKENIZER_FILE = "word_bpe_49k.json"

# A word of Latin letters with closing ASCII punctuation: lower-casing and splitting it
# needs none of the tokenizer's own rules for other scripts, digits and apostrophes.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")
_LATIN = "".join(map(chr, range(0xDF, 0x100)))
KNOWN_WORDS = 400_000


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def tokenizer_text(path: str) -> str:
    """The tokenizer's definition, read once where the job starts; tasks get it with their code."""
    with open(path, encoding="utf-8") as file:
        return file.read()


class WordEncoder:
    """Ids of texts under a tokenizer that treats every white-space separated word alone."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        byte_level = ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {ord(c): byte_level.pre_tokenize_str(c)[0][0] for c in _LATIN}
        self.forget()

    def forget(self) -> None:
        self.codes = Codes()
        # Ids are kept as bytes, which take a quarter of the memory of a tuple.
        self.stems: dict[str, bytes] = {}
        self.ids, self.ends = array("I"), array("q", [0])

    def _model_ids(self, piece: str) -> bytes:
        found = self.stems.get(piece)
        if found is None:
            found = self.stems[piece] = array("I", [token.id for token in self.model.tokenize(piece)]).tobytes()
        return found

    def _encode_new(self) -> None:
        found: list[bytes] = []
        odd, places = [], []
        for word in b" ".join(self.codes.new).decode().split(" "):
            # Most new words are plain letters; the pattern takes far longer to say so.
            if word.isalpha() and word.isascii():
                found.append(self._model_ids(word.lower()))
            elif plain := PLAIN_WORD.fullmatch(word):
                stem, marks = plain.groups()
                stem = stem.lower()
                ids = self._model_ids(stem if stem.isascii() else stem.translate(self.letters))
                found.append(ids + self._model_ids(marks) if marks else ids)
            else:
                odd.append(word)
                places.append(len(found))
                found.append(b"")
        if odd:
            encoded = self.tokenizer.encode_batch_fast(odd, add_special_tokens=False)
            for place, encoding in zip(places, encoded, strict=True):
                found[place] = array("I", encoding.ids).tobytes()
        self.ids.frombytes(b"".join(found))
        lengths = np.fromiter(map(len, found), np.int64, len(found)) // self.ids.itemsize
        self.ends.frombytes((self.ends[-1] + np.cumsum(lengths)).tobytes())
        self.codes.new = []

    def _look_up(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all words of the texts in a row, and how many words each text has."""
        if len(self.codes) > KNOWN_WORDS:
            self.forget()
        words = [text.encode().split() for text in texts]
        counts = np.fromiter(map(len, words), np.int64, len(words))
        codes = np.fromiter(map(self.codes.__getitem__, chain.from_iterable(words)), np.int64, int(counts.sum()))
        if self.codes.new:
            self._encode_new()
        return codes, counts

    def encode_all(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many ids each text has."""
        codes, counts = self._look_up(texts)
        ends = np.frombuffer(self.ends, np.int64)
        first = ends[codes]
        lengths = ends[codes + 1] - first
        after = np.cumsum(lengths)
        places = np.repeat(first - (after - lengths), lengths) + np.arange(int(lengths.sum()))
        ids = np.frombuffer(self.ids, np.uint32)[places] if len(places) else np.empty(0, np.uint32)
        return ids, np.diff(np.concatenate(([0], after))[np.concatenate(([0], np.cumsum(counts)))])

    def encode(self, text: str) -> np.ndarray:
        return self.encode_all([text])[0]

    def count_all(self, texts: list[str]) -> np.ndarray:
        """How many ids each text has."""
        codes, counts = self._look_up(texts)
        ends = np.frombuffer(self.ends, np.int64)
        after = np.concatenate(([0], np.cumsum(ends[codes + 1] - ends[codes])))
        return np.diff(after[np.concatenate(([0], np.cumsum(counts)))])


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """The encoder of this Python worker. Tasks should make it forget their words when they end."""
    return WordEncoder(definition)
