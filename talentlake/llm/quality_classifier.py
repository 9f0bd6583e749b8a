"""A quality classifier by co-training on two views of a document.

One classifier sees only the text: how often pairs of neighbouring characters occur, by
hash, and how much the words repeat. The other sees only what is known about the page:
its source, language and length. Both start from labelled documents. In each round, each
labels the unlabelled documents that it is surest of, and the other learns from these as
well. At the end, each view's output is calibrated on labelled documents that no round
has learned from, and the two are combined as independent evidence.

Models are fitted on bounded samples: `most_labelled` documents of each label and
`most_unlabelled` others. Every document is then scored by its whole text.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentlake.llm.batches import arrow_schema, documents, split_words, text_slices
from talentlake.llm.samples import sample_documents

PAIR_BINS = 256
TEXT_FEATURES = PAIR_BINS + 4
PAGE_FEATURES = 128

CALIBRATION_SHARE = 4  # one labelled document of so many is kept for the calibration
ROUNDS = 3
SURE = 0.95
MOST_TAUGHT = 500  # documents of either label that a view passes on in a round


def text_features(texts: pa.Array) -> np.ndarray:
    """One row per text: its character pairs by bin, then its size and how much it repeats."""
    rows = np.zeros((len(texts), TEXT_FEATURES), np.float32)
    distinct, places, ends = split_words(texts)
    sizes = pc.binary_length(distinct).to_numpy()
    for row, text, words in zip(rows, pc.fill_null(texts, "").to_numpy(zero_copy_only=False), documents(places, ends)):
        c = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
        if len(c) > 1:
            pairs = ((c[:-1] << np.uint32(8) | c[1:]) * np.uint32(0x9E3779B1)) >> np.uint32(24)
            row[:PAIR_BINS] = np.sqrt(np.bincount(pairs, minlength=PAIR_BINS) / len(pairs))
        row[PAIR_BINS:] = (np.log1p(len(words)), sizes[words].mean(), len(np.unique(words)) / len(words),
                           (words[1:] == words[:-1]).mean() if len(words) > 1 else 0.0)
    return rows


def page_features(values: list[Column]) -> Column:
    """For each known property of the page, the feature that its value hashes to."""
    return F.array(*[F.pmod(F.xxhash64(F.lit(i), v), F.lit(PAGE_FEATURES)).cast("int") for i, v in enumerate(values)])


def one_hot(features: np.ndarray) -> np.ndarray:
    rows = np.zeros((len(features), PAGE_FEATURES), np.float32)
    np.put_along_axis(rows, features, 1.0, axis=1)
    return rows


@dataclass
class View:
    """Logistic regression on standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray  # the last one is the bias

    def logits(self, x: np.ndarray) -> np.ndarray:
        return (x - self.mean) / self.scale @ self.weights[:-1] + self.weights[-1]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_view(x: np.ndarray, y: np.ndarray, ridge: float = 5.0, steps: int = 8) -> View:
    """Newton's method with a ridge penalty."""
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-3
    z = np.column_stack([(x - mean) / scale, np.ones(len(x))]).astype(np.float64)
    penalty = np.full(z.shape[1], ridge)
    penalty[-1] = 1e-3
    w = np.zeros(z.shape[1])
    for _ in range(steps):
        p = sigmoid(z @ w)
        curve = (z * (p * (1 - p))[:, None]).T @ z + np.diag(penalty)
        w -= np.linalg.solve(curve, z.T @ (p - y) + penalty * w)
    return View(mean, scale, w)


@dataclass
class Model:
    """The two views, a slope and offset for each that calibrate it, and the share of good documents."""

    text: View
    page: View
    calibration: list[tuple[float, float]]
    prior: float

    def scores(self, text: np.ndarray, page: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per document, the chance that it is good by its text, by its page, and by both."""
        by_text, by_page = (slope * view.logits(x) + offset for view, x, (slope, offset) in
                            zip((self.text, self.page), (text, page), self.calibration))
        return sigmoid(by_text), sigmoid(by_page), sigmoid(by_text + by_page - self.prior)


def co_train(text: np.ndarray, page: np.ndarray, labels: np.ndarray) -> Model:
    """Fit both views; `labels` are 1, 0, or -1 for unlabelled documents."""
    known = np.flatnonzero(labels >= 0)
    held, taught = known[::CALIBRATION_SHARE], np.delete(known, np.s_[::CALIBRATION_SHARE])
    views, features = [], (text, page)
    own = [labels.copy(), labels.copy()]
    for labels_of in own:
        labels_of[held] = -1
    free = labels < 0
    for turn in range(ROUNDS + 1):
        views = [fit_view(x[y >= 0], y[y >= 0]) for x, y in zip(features, own)]
        if turn == ROUNDS:
            break
        for teacher, pupil in ((0, 1), (1, 0)):
            odds = sigmoid(views[teacher].logits(features[teacher]))
            for label, certainty in ((1, odds), (0, 1 - odds)):
                sure = np.flatnonzero(free & (own[pupil] < 0) & (certainty >= SURE))
                own[pupil][sure[np.argsort(-certainty[sure], kind="stable")[:MOST_TAUGHT]]] = label
    calibration = []
    for view, x in zip(views, features):
        logits = view.logits(x[held])[:, None]
        line = fit_view(logits, labels[held], ridge=1.0)
        slope = float(line.weights[0] / line.scale[0])
        calibration.append((slope, float(line.weights[1] - slope * line.mean[0])))
    share = np.clip(labels[held].mean(), 0.01, 0.99)
    return Model(*views, calibration, float(np.log(share / (1 - share))))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text"):
        rows = [r.tobytes() for r in text_features(batch["text"])]
        yield pa.RecordBatch.from_arrays([batch["class"], pa.array(rows, pa.binary()), batch["page"]],
                                         ["class", "text", "page"])


def _view_columns(docs: DataFrame, id_col: str, text_col: str, page_cols: tuple[str, ...], size_col: str) -> DataFrame:
    size = F.floor(F.log2(F.greatest(F.col(size_col), F.lit(0)) + 1))
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"),
                       page_features([*(F.col(c).cast("string") for c in page_cols), size]).alias("page"))


def train(docs: DataFrame, labels: DataFrame, most_labelled: int = 2000, most_unlabelled: int = 4000,
          id_col: str = "doc_id", text_col: str = "text", page_cols: tuple[str, ...] = ("source", "lang"),
          size_col: str = "n_chars") -> Model | None:
    """Fit the classifier on samples; `labels` has the id and `quality`, 1 or 0.

    Null qualities count as unlabelled. Without documents of both labels, there is no model.
    """
    quality = labels.where("quality is not null").groupBy(F.col(id_col).alias("labelled")).agg(
        F.min("quality").alias("quality"))
    ids = docs.select(F.col(id_col).alias("id")).join(quality, F.col("id") == F.col("labelled"), "left").select(
        "id", F.coalesce(F.col("quality").cast("int"), F.lit(-1)).alias("quality"))
    views = _view_columns(docs, id_col, text_col, page_cols, size_col)
    samples = [sample_documents(ids.where(chosen), most, F.col("quality"), "id").select("id", "class")
               for chosen, most in ((F.col("quality") >= 0, most_labelled), (F.col("quality") < 0, most_unlabelled))]
    # Bounded: `most_labelled` rows for each of two labels and `most_unlabelled` others.
    rows = views.join(F.broadcast(samples[0].unionAll(samples[1]).distinct()), "id").select(
        "class", "text", "page").mapInArrow(_features, "class int, text binary, page array<int>").collect()
    rows.sort(key=lambda r: (r["text"], r["page"]))
    found = np.array([r["class"] for r in rows])
    if not {0, 1} <= set(found.tolist()):
        return None
    text = np.stack([np.frombuffer(r["text"], np.float32) for r in rows])
    return co_train(text, one_hot(np.array([r["page"] for r in rows])), found)


def _score(batches: Iterator[pa.RecordBatch], model: Model | None, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text"):
        if model is None:
            scores = (pa.nulls(batch.num_rows, pa.float64()),) * 3
        else:
            page = one_hot(pc.list_flatten(batch["page"]).to_numpy().reshape(batch.num_rows, -1))
            scores = (pa.array(s, pa.float64()) for s in model.scores(text_features(batch["text"]), page))
        yield pa.RecordBatch.from_arrays([batch["id"].cast(schema[0].type), *scores], schema=schema)


def score(docs: DataFrame, model: Model | None, id_col: str = "doc_id", text_col: str = "text",
          page_cols: tuple[str, ...] = ("source", "lang"), size_col: str = "n_chars") -> DataFrame:
    """One row per document: id, `text_score`, `page_score` and `score`, each from 0 (poor) to 1 (good).

    Null counts as the empty text, and null properties as a value of their own. Without
    a model, the scores are null.
    """
    source = _view_columns(docs, id_col, text_col, page_cols, size_col)
    out = f"id {source.schema['id'].dataType.simpleString()}, text_score double, page_score double, score double"
    return source.mapInArrow(functools.partial(_score, model=model, schema=arrow_schema(out)), out).withColumnRenamed(
        "id", id_col)
