"""Language identification by sparse multinomial logistic regression on character n-grams.

A text is lower-cased, and what is between its letters counts as one space. Its
one- to three-character sequences are hashed to features and weighted by TF-IDF. The
weights are trained by follow-the-regularised-leader with an elastic net, which leaves
most of them at zero, and a temperature fitted on labelled texts that the training
didn't see makes the scores honest.

The document frequencies are counted over all labelled texts, and the weights are fitted
on a bounded sample of these (`most_per_language`); every text is then read to its end.
"""

from __future__ import annotations

import functools
import itertools
import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentlake.llm.batches import arrow_schema, text_slices
from talentlake.llm.samples import sample_documents

FEATURES = 1 << 17
UNKNOWN = "und"
SPACE = 32
CALIBRATION_SHARE = 5  # one text of so many in each language is kept for the temperature


def letter_table() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.array([unicodedata.category(chr(c))[0] == "L" for c in range(sys.maxunicode + 1)])


def ngram_features(texts: pa.Array, letters: np.ndarray) -> Iterator[np.ndarray]:
    """For each text, the feature of every n-gram in it; none if it has no letter.

    `letters` is the `letter_table`.
    """
    for text in pc.utf8_lower(pc.fill_null(texts, "")).to_numpy(zero_copy_only=False):
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        letter = letters[points]
        keep = letter | np.concatenate([[False], letter[:-1]])
        c = np.where(letter, points, SPACE)[keep].astype(np.uint32)
        if not len(c):
            yield c
            continue
        c = np.concatenate([[np.uint32(SPACE)], c])
        one = c * np.uint32(0x9E3779B1)
        two = (one[:-1] ^ c[1:]) * np.uint32(0x85EBCA6B)
        three = (two[:-1] ^ c[2:]) * np.uint32(0xC2B2AE35)
        yield np.concatenate([one, two, three]) >> np.uint32(32 - 17)


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # a row per feature, IDF included, and a column per language
    bias: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        return self.weights[features].mean(axis=0) + self.bias

    def predict(self, features: np.ndarray) -> tuple[str, float]:
        if not len(features) or not self.languages:
            return UNKNOWN, 0.0
        odds = softmax(self.logits(features) / self.temperature)
        best = int(odds.argmax())
        return self.languages[best], float(odds[best])


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: list[str], idf: np.ndarray, alpha: float = 0.5,
        beta: float = 1.0, l1: float = 0.02, l2: float = 0.01, epochs: int = 2) -> LanguageModel:
    """Train on texts given as (distinct features, counts), with the IDF of every feature."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((FEATURES, 0), np.float32), np.zeros(0, np.float32))
    scale = 50.0  # brings the small relative frequencies near one
    z, n = (np.zeros((FEATURES + 1, len(languages))) for _ in range(2))

    def weights(at) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    target = [languages.index(label) for label in labels]
    # Each language trains on its first text and keeps its second, then every fifth.
    turns = [itertools.count() for _ in languages]
    is_held = [next(turns[t]) % CALIBRATION_SHARE == 1 for t in target]
    held = [i for i, kept in enumerate(is_held) if kept]
    training = [i for i, kept in enumerate(is_held) if not kept or len(rows) < 10 * CALIBRATION_SHARE]
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(training):
            features, counts = rows[i]
            at = np.append(features, FEATURES)  # the last one is the bias
            x = np.append(counts / counts.sum() * idf[features] * scale, 1.0)
            w = weights(at)
            error = softmax(x @ w)
            error[target[i]] -= 1
            gradient = x[:, None] * error
            z[at] += gradient - (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / alpha * w
            n[at] += gradient**2
    w = weights(slice(None))
    model = LanguageModel(languages, (w[:-1] * idf[:, None] * scale).astype(np.float32), w[-1].astype(np.float32))
    if not held:
        return model
    logits = np.array([counts @ model.weights[features] / counts.sum() + model.bias for features, counts in
                       (rows[i] for i in held)])
    truth = [target[i] for i in held]

    def loss(temperature: float) -> float:
        return -np.log(softmax(logits / temperature)[range(len(held)), truth] + 1e-12).sum()

    model.temperature = float(min(np.geomspace(0.1, 10, 41), key=loss))
    return model


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    letters = letter_table()
    for batch in text_slices(batches, "text"):
        counted = [np.unique(f, return_counts=True) for f in ngram_features(batch["text"], letters)]
        yield pa.RecordBatch.from_arrays(
            [batch["class"], *(pa.array([part.astype("<u4").tobytes() for part in parts], pa.binary())
                               for parts in zip(*counted))], ["class", "features", "counts"])


def _count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many of the task's texts each feature occurs; the last one, FEATURES, stands for any feature."""
    letters = letter_table()
    texts, seen = np.zeros(FEATURES + 1, np.int64), np.zeros(FEATURES + 1, bool)
    for batch in text_slices(batches, "text"):
        for features in ngram_features(batch["text"], letters):
            if len(features):
                seen[features] = seen[FEATURES] = True
                texts[np.flatnonzero(seen)] += 1
                seen[features] = False
    found = np.flatnonzero(texts)
    yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(texts[found])], ["feature", "texts"])


def inverse_frequencies(texts: DataFrame) -> np.ndarray:
    """The IDF of every feature over the column `text`."""
    counted = texts.select("text").mapInArrow(_count_texts, "feature int, texts long")
    frequency = np.zeros(FEATURES + 1)
    for feature, count in counted.groupBy("feature").agg(F.sum("texts")).collect():  # a row per feature at most
        frequency[feature] = count
    return np.log((1 + frequency[FEATURES]) / (1 + frequency[:FEATURES])) + 1


def train(docs: DataFrame, label: Column, most_per_language: int = 1000, id_col: str = "doc_id",
          text_col: str = "text") -> LanguageModel:
    """Fit on at most `most_per_language` documents of each non-null label.

    Texts without a letter teach nothing. Without labelled texts, the model knows no language.
    """
    labelled = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("text"), label.alias("label"))
    sample = sample_documents(labelled, most_per_language, F.col("label"), id_col).select("class", "text")
    counted = sample.mapInArrow(_count, "class string, features binary, counts binary").where(
        F.octet_length("features") > 0).collect()
    counted.sort(key=lambda r: (r["class"], r["features"]))
    rows = [(np.frombuffer(r["features"], "<u4"), np.frombuffer(r["counts"], "<u4")) for r in counted]
    return fit(rows, [r["class"] for r in counted], inverse_frequencies(labelled.where("label is not null")))


def _predict(batches: Iterator[pa.RecordBatch], model: LanguageModel, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    letters = letter_table()
    for batch in text_slices(batches, "text"):
        found = [model.predict(f) for f in ngram_features(batch["text"], letters)]
        yield pa.RecordBatch.from_arrays(
            [batch["id"].cast(schema[0].type), *(pa.array(x, f.type) for x, f in zip(zip(*found), list(schema)[1:]))],
            schema=schema)


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, `lang_pred` and `score`, its probability.

    Null texts and texts without a letter are `und` with score 0.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    out = f"id {source.schema['id'].dataType.simpleString()}, lang_pred string, score double"
    run = functools.partial(_predict, model=model, schema=arrow_schema(out))
    return source.mapInArrow(run, out).withColumnRenamed("id", id_col)
