"""Language identification with hyperdimensional letter profiles.

Every letter owns a random vector of +1 and -1.  A three-letter sequence is
the elementwise product of its letters' vectors, each rotated by its place, so
different sequences are nearly orthogonal.  A text is the sum over its
sequences, a language the sum over its texts, and a text takes the language
with the highest cosine.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.llm.batches import by_length
from dockflow.llm.memo import keep_latest

DIMENSIONS = 512
UNKNOWN = "und"
BLOCK = 4096


class LetterVectors:
    """Random vectors of letters, made from the letter's code point when first met.

    Row 0 stands for whatever separates words.
    """

    def __init__(self, seed: int = 7):
        self.seed = seed
        self.rows = np.full(0x110000, -1, np.int32)
        self.places = [np.zeros((0, DIMENSIONS), np.int8) for _ in range(3)]
        self.rows[ord(" ")] = self._add([ord(" ")])[0]

    def _add(self, characters: list[int]) -> np.ndarray:
        drawn = np.stack([np.random.default_rng([self.seed, c]).integers(0, 2, DIMENSIONS, np.int8) * 2 - 1
                          for c in characters]).astype(np.int8)
        first = len(self.places[0])
        self.places = [np.concatenate([old, np.roll(drawn, place, axis=1)]) for place, old in enumerate(self.places)]
        return np.arange(first, first + len(characters))

    def sequences(self, text: str) -> np.ndarray:
        """Codes of the text's three-letter sequences, word gaps included; none for a text without letters."""
        characters = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
        rows = self.rows[characters]
        if rows.min() < 0:
            new = np.unique(characters[rows < 0]).tolist()
            self.rows[[c for c in new if not chr(c).isalpha()]] = 0
            if letters := [c for c in new if chr(c).isalpha()]:
                self.rows[letters] = self._add(letters)
            rows = self.rows[characters]
        rows = rows[np.append(True, (rows[1:] | rows[:-1]) != 0)].astype(np.int64)
        return (rows[:-2] << 42) | (rows[1:-1] << 21) | rows[2:]

    def bundle(self, codes: np.ndarray) -> np.ndarray:
        """The sum of the sequences' vectors."""
        distinct, counts = np.unique(codes, return_counts=True)
        total = np.zeros(DIMENSIONS)
        for at in range(0, len(distinct), BLOCK):
            part = distinct[at:at + BLOCK]
            vectors = self.places[2][part >> 42]
            vectors *= self.places[1][(part >> 21) & 0x1FFFFF]
            vectors *= self.places[0][part & 0x1FFFFF]
            total += counts[at:at + BLOCK].astype(np.float32) @ vectors.astype(np.float32)
        return total


@keep_latest
def _letters() -> LetterVectors:
    return LetterVectors()


@dataclass(frozen=True)
class LanguageModel:
    """Languages and their prototypes, one unit vector each; as large as the number of languages."""

    languages: tuple[str, ...]
    prototypes: np.ndarray


def learn_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Bundle every text with a language into that language's prototype.

    Each task sums its own texts; the partial sums meet in one sum per
    language, so a language with most of the rows is no burden.
    """

    def partial_sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        letters, sums = _letters(), {}
        for part in itertools.chain.from_iterable(map(by_length, frames)):
            for name, texts in part.groupby("lang")["text"]:
                codes = np.concatenate([letters.sequences(t) for t in texts])
                sums[name] = sums.get(name, 0) + letters.bundle(codes)
        if sums:
            yield pd.DataFrame({"lang": list(sums), "total": list(sums.values())})

    known = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    totals = (known.mapInPandas(partial_sums, "lang string, total array<double>")
              .groupBy("lang").agg(Summarizer.sum(array_to_vector("total")).alias("total"))
              .orderBy("lang").collect())
    vectors = [(r["lang"], np.asarray(r["total"].toArray())) for r in totals]
    vectors = [(name, v / np.linalg.norm(v)) for name, v in vectors if np.linalg.norm(v) > 0]
    return LanguageModel(tuple(name for name, _ in vectors),
                         np.array([v for _, v in vectors]).reshape(-1, DIMENSIONS))


def identify(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang`` and ``score`` (cosine, 0 to 1) for a text column.

    NULL, texts without a letter, and every text under an empty model give
    ``und`` with score 0; equal cosines take the first language by name.
    """

    @F.pandas_udf("lang string, score double")
    def identified(texts: pd.Series) -> pd.DataFrame:
        letters, names, scores = _letters(), [], []
        for t in texts:
            best, score = UNKNOWN, 0.0
            codes = letters.sequences(t or "")
            if len(codes) and model.languages:
                vector = letters.bundle(codes)
                cosines = model.prototypes @ vector / max(np.linalg.norm(vector), 1e-12)
                at = int(cosines.argmax())
                best, score = model.languages[at], float(min(max(cosines[at], 0.0), 1.0))
            names.append(best)
            scores.append(score)
        return pd.DataFrame({"lang": names, "score": scores})

    return identified(text)


def keep_known_languages(docs: DataFrame, model: LanguageModel, text: str = "text",
                         min_score: float = 0.3) -> DataFrame:
    """The rows whose text resembles a learned language, with all their columns."""
    return docs.where(identify(F.col(text), model)["score"] >= min_score)
