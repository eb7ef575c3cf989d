"""Hierarchical language identification.

A text is first assigned to a language family, then to a language of that family. Both steps
are votes of one-versus-one linear support vector machines, trained with Spark ML on hashed
letter trigrams, so closely related languages are told apart by classifiers of their own.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, functions as F, types as T

from caselake.llm.tables import remember_only, saved

#: Language codes by family. Other codes are families of their own.
FAMILIES = {
    "germanic": "da de en is nl no sv",
    "romance": "ca es fr it pt ro",
    "slavic": "bg cs pl ru sk sr uk",
}
#: Given to texts without any letter.
UNDETERMINED = "und"
FEATURES = 2048
#: Labelled texts of each language that the classifiers are fitted on, about.
SAMPLE_PER_LANGUAGE = 1000
BLOCK_CHARS = 1 << 20
_NOT_LETTERS = re.compile(r"[\W\d_]+")


def family_of(language: str) -> str:
    return next((name for name, codes in FAMILIES.items() if language in codes.split()), language)


def trigram_features(text: str | None) -> np.ndarray | None:
    """Unit vector of hashed trigrams of the whole text's letters; None if it has none."""
    counts, letters = np.zeros(FEATURES, np.float32), False
    for start in range(0, len(text or ""), BLOCK_CHARS):
        words = _NOT_LETTERS.sub(" ", text[start : start + BLOCK_CHARS].lower())
        letters = letters or any(map(str.isalpha, words))
        b = np.frombuffer(f" {words} ".encode(), np.uint8).astype(np.uint32)
        codes = (b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761)
        counts += np.bincount(codes >> np.uint32(21), minlength=FEATURES)
    if not letters:
        return None
    counts = np.sqrt(counts)
    return counts / np.linalg.norm(counts)


@dataclass(frozen=True)
class Vote:
    """One-versus-one machines over ``names``; each row of ``weights`` (bias last) decides a pair."""

    names: list[str]
    weights: np.ndarray

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row the index of the winner and how sure its closest duel is (0 to 1)."""
        n, pairs = len(self.names), list(combinations(range(len(self.names)), 2))
        if not pairs:
            return np.zeros(len(features), int), np.ones(len(features))
        margins = features @ self.weights[:, :-1].T + self.weights[:, -1]
        wins, strength = np.zeros((len(features), n)), np.zeros((len(features), n))
        closest = np.full((len(features), n), np.inf)
        for (a, b), margin in zip(pairs, margins.T):
            for side, signed in ((a, margin), (b, -margin)):
                wins[:, side] += signed > 0
                strength[:, side] += signed
                closest[:, side] = np.minimum(closest[:, side], signed)
        winner = np.lexsort((strength, wins), axis=1)[:, -1]
        margin = closest[np.arange(len(features)), winner]
        return winner, 1 / (1 + np.exp(-2 * np.clip(margin, -30, 30)))


def _fit_vote(rows: DataFrame, names: list[str], column: str) -> Vote:
    weights = [np.zeros(FEATURES + 1)][:0]
    for a, b in combinations(names, 2):
        pair = rows.where(F.col(column).isin(a, b)).withColumn("label", (F.col(column) == a).cast("double"))
        model = LinearSVC(maxIter=30, regParam=1e-4, standardization=False).fit(pair)
        weights.append(np.append(model.coefficients.toArray(), model.intercept))
    return Vote(names, np.array(weights, np.float32))


@dataclass(frozen=True)
class LanguageModel:
    families: Vote | None
    languages: dict[str, Vote]

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"lang": UNDETERMINED, "score": 0.0}, index=range(len(texts)))
        found = [(i, x) for i, t in enumerate(texts) if (x := trigram_features(t)) is not None]
        if not found or self.families is None:
            return out
        rows, features = np.array([i for i, _ in found]), np.stack([x for _, x in found])
        family, sure = self.families.decide(features)
        for number, name in enumerate(self.families.names):
            inside = np.flatnonzero(family == number)
            if len(inside):
                vote = self.languages[name]
                winner, surer = vote.decide(features[inside])
                out.loc[rows[inside], "lang"] = np.array(vote.names, object)[winner]
                out.loc[rows[inside], "score"] = (sure[inside] * surer).astype(float)
        return out


def train_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", seed: int = 0) -> LanguageModel:
    """Fit on about ``SAMPLE_PER_LANGUAGE`` texts of each language, picked by a hash.

    Rows without a language or without letters teach nothing. Without any usable row the
    model answers ``und`` for every text.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang is not null")
    sizes = rows.groupBy("lang").agg(F.count("*").alias("n"))
    share = F.broadcast(sizes.select("lang", (F.lit(float(SAMPLE_PER_LANGUAGE)) / F.col("n")).alias("share")))
    draw = F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(1 << 20)) / (1 << 20)
    sample = rows.join(share, "lang").where(draw < F.col("share")).select("lang", "text")

    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def features(texts: pd.Series) -> pd.Series:
        remember_only(None)
        return texts.map(trigram_features)

    @F.pandas_udf("string")
    def family(languages: pd.Series) -> pd.Series:
        return languages.map(family_of)

    sample = sample.select("lang", family("lang").alias("family"), features("text").alias("values"))
    # Filtered only once saved: Spark would move the filter, and the features, to before the draw.
    sample = saved(sample, "language-sample").where("values is not null")
    sample = sample.select("lang", "family", array_to_vector("values").alias("features")).persist()
    members: dict[str, list[str]] = {}
    for row in sample.select("family", "lang").distinct().orderBy("family", "lang").collect():
        members.setdefault(row["family"], []).append(row["lang"])
    languages = {name: _fit_vote(sample, langs, "lang") for name, langs in members.items()}
    families = _fit_vote(sample, list(members), "family") if members else None
    sample.unpersist()
    return LanguageModel(families, languages)


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``prediction``, a struct of lang and score (0 to 1).

    Null texts and texts without letters get ``und`` and 0. All rows and columns stay.
    """

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        remember_only(None)
        blocks = [model.predict(texts.iloc[i : i + 500]) for i in range(0, len(texts), 500)]
        return pd.concat(blocks, ignore_index=True) if blocks else model.predict(texts)

    return docs.withColumn("prediction", predict(F.col(text_col)))
