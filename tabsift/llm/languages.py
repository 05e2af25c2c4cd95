"""Language identification by the nearest of several centroids a language.

A text is a vector of hashed byte n-grams of its letters, weighted by TF-IDF
and scaled to length one. Each language is a few centroids, since its texts
differ in kind and spelling. A text gets the language of the centroid with the
largest cosine; one that is further from it than the training texts were is
marked as an outlier.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tabsift.llm import fingerprints as fp

DIMENSIONS = 4096
CENTROIDS = 4
#: Training texts a language: enough for stable centroids, and a bound on what the driver holds.
SAMPLE = 400
#: A text is an outlier if its cosine is below this share of the lowest one in training.
OUTLIER_SHARE = 0.5

_LETTER = regex.compile(r"\p{L}")
_WORD = fp.NOT_SPACE.copy()
_WORD[:0x80] = False
_WORD[[*range(0x61, 0x7B)]] = True


def letter_vectors(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Unweighted vectors of a column's texts, chunk by chunk, and which texts have a letter."""
    for chunk in fp.chunks(pc.utf8_lower(texts), rows=64):
        rows = len(chunk.bounds) - 1
        letters = _WORD[chunk.data]
        data = np.where(letters, chunk.data, 0).astype(np.uint32)
        row = np.repeat(np.arange(rows), np.diff(chunk.bounds))
        counts = np.zeros(rows * DIMENSIONS)
        for size in (1, 2, 3):
            n = max(0, len(data) - size + 1)
            code = np.full(n, size, dtype=np.uint32)
            for k in range(size):
                code = (code ^ data[k:k + n]) * np.uint32(0x01000193)
            ends_in_word = letters[size - 1:] & (row[:n] == row[size - 1:])
            slot = (code * np.uint32(0x9E3779B1) >> np.uint32(12)) % np.uint32(DIMENSIONS)
            counts += np.bincount((row[:n] * DIMENSIONS + slot)[ends_in_word], minlength=len(counts))
        has_letter = np.bincount(row[letters & (chunk.data < 0x80)], minlength=rows) > 0
        for i in np.flatnonzero(~has_letter & (np.bincount(row[letters], minlength=rows) > 0)):
            text = bytes(chunk.data[chunk.bounds[i]:chunk.bounds[i + 1]]).decode()
            has_letter[i] = _LETTER.search(text) is not None
        yield np.log1p(counts.reshape(rows, DIMENSIONS)), has_letter


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-12)


def _cluster(vectors: np.ndarray, k: int) -> np.ndarray:
    """Up to k centroids of unit vectors by cosine, from starting points that lie far apart."""
    chosen = [int((vectors @ vectors.mean(axis=0)).argmax())]
    while len(chosen) < min(k, len(vectors)):
        chosen.append(int((vectors @ vectors[chosen].T).max(axis=1).argmin()))
    centroids = vectors[chosen]
    for _ in range(20):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        centroids = _unit(np.stack([vectors[nearest == c].mean(axis=0) if (nearest == c).any() else centroids[c]
                                    for c in range(len(centroids))]))
    return centroids


@dataclass
class LanguageModel:
    """Centroids with their languages, the weight of each dimension, and the lowest cosine that is no outlier."""

    languages: list[str]
    centroids: np.ndarray
    weights: np.ndarray
    floors: np.ndarray

    @classmethod
    def fit(cls, languages: list[str], vectors: np.ndarray) -> LanguageModel:
        weights = np.log((1 + len(vectors)) / (1 + (vectors > 0).sum(axis=0))) + 1
        unit = _unit(vectors * weights)
        names, centroids, floors = [], [], []
        labels = np.array(languages, dtype=object)
        for language in sorted(set(languages)):
            own = unit[labels == language]
            found = _cluster(own, CENTROIDS)
            near = own @ found.T
            names += [language] * len(found)
            centroids.append(found)
            floors += [OUTLIER_SHARE * near[near.argmax(axis=1) == c, c].min(initial=1) for c in range(len(found))]
        return cls(names, np.concatenate(centroids), weights, np.array(floors))


def sample_vectors(labelled: DataFrame, key: str, text: str, label: str) -> tuple[list[str], np.ndarray]:
    """Labels and vectors of at most ``SAMPLE`` texts a label, chosen by the hash of their key."""
    order = Window.partitionBy("label").orderBy("draw")
    chosen = labelled.where(F.col(label).isNotNull() & F.col(text).isNotNull()).select(
        F.col(label).alias("label"), F.xxhash64(key).alias("draw")).withColumn("rank", F.row_number().over(order)).where(
        F.col("rank") <= SAMPLE).select("draw", F.lit(True).alias("chosen")).distinct()

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for found, has_letter in letter_vectors(batch.column(1)):
                keep = np.flatnonzero(has_letter)
                packed = pa.array([row.astype(np.float32).tobytes() for row in found[keep]], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at + keep)), packed], ["label", "vector"])
                at += len(found)

    texts = labelled.where(F.col(label).isNotNull()).select(
        F.col(label).alias("label"), F.col(text).alias("words"), F.xxhash64(key).alias("draw"))
    rows = texts.join(F.broadcast(chosen), "draw").select("label", "words").mapInArrow(
        vectors, "label string, vector binary").collect()
    if not rows:
        raise ValueError("no labelled text has a letter")
    return [r[0] for r in rows], np.stack([np.frombuffer(r[1], dtype=np.float32) for r in rows]).astype(np.float64)


def fit_languages(labelled: DataFrame, key: str = "doc_id", text: str = "text", label: str = "lang") -> LanguageModel:
    """Fit centroids to a bounded sample of the rows that have a label."""
    return LanguageModel.fit(*sample_vectors(labelled, key, text, label))


def predict_languages(documents: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """All rows and columns of ``documents`` plus lang_pred, score and outlier, which replace columns so named.

    score is the cosine to the nearest centroid, from 0 to 1. NULL texts and
    texts without a letter get ``und``, score 0 and count as outliers.
    """

    @F.arrow_udf("struct<lang_pred: string, score: double, outlier: boolean>")
    def nearest(texts: pa.Array) -> pa.Array:
        names, scores, outliers = [], [], []
        for vectors, has_letter in letter_vectors(texts):
            near = _unit(vectors * model.weights) @ model.centroids.T
            best = near.argmax(axis=1)
            top = near[np.arange(len(near)), best]
            names += [model.languages[b] if known else "und" for b, known in zip(best, has_letter)]
            scores.append(np.where(has_letter, np.clip(top, 0, 1), 0))
            outliers.append(~has_letter | (top < model.floors[best]))
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(np.concatenate([[], *scores])),
             pa.array(np.concatenate([np.zeros(0, bool), *outliers]))], ["lang_pred", "score", "outlier"])

    kept = documents.drop("lang_pred", "score", "outlier")
    row = F.struct(*[F.col(f"`{c}`") for c in kept.columns]).alias("row")
    return documents.select(row, nearest(F.col(text)).alias("nearest")).select("row.*", "nearest.*")
