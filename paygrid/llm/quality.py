"""A document quality classifier that learns from document labels which passages matter.

A text is a bag of passages of 512 bytes.  Each passage is encoded from how
often kinds of characters occur in it and how its words repeat.  A gate
weighs the passages against each other (gated attention), and the weighted
passage representation gives the document's score, so a long good text with a
stretch of junk is judged by the stretch as far as the labels say it matters.
Encoder, gate and output are trained together on document labels alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paygrid.llm.words import slices, text_bytes, word_hashes

PASSAGE_BYTES = 512
# Most labelled documents that training reads, taken in order of a hash of their ids.
TRAINING_DOCUMENTS = 1500
THRESHOLD = 0.7
HIDDEN, GATE = 24, 12
# Text encoded at a time; the working arrays take about 45 times as much.
_SLICE_BYTES = 1 << 20
STEPS, RATE, DECAY, SEED = 200, 0.02, 1e-4, 3

# kinds of bytes: every ASCII punctuation mark, lower case, upper case, digits, spaces, line ends, controls, others
_KIND = np.full(256, 6, dtype=np.int64)
_KIND[[0x20, 0x09]] = 3
_KIND[[0x0A, 0x0D]] = 4
_KIND[:32][_KIND[:32] == 6] = 5
_KIND[ord("a"):ord("z") + 1] = 0
_KIND[ord("A"):ord("Z") + 1] = 1
_KIND[ord("0"):ord("9") + 1] = 2
_MARKS = [c for c in range(33, 127) if not chr(c).isalnum()]
_KIND[_MARKS] = 7 + np.arange(len(_MARKS))
_KINDS = 7 + len(_MARKS)
FEATURES = _KINDS + 4


def passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages, and each text's offsets in them; a text without bytes has one empty passage."""
    data, at = text_bytes(texts)
    sizes = np.diff(at)
    offsets = np.concatenate([[0], np.cumsum(np.maximum(-(-sizes // PASSAGE_BYTES), 1))])
    n = offsets[-1]
    owner = np.repeat(np.arange(len(sizes)), sizes)
    cell = offsets[owner] + (np.arange(len(data)) - at[owner]) // PASSAGE_BYTES
    counts = np.bincount(cell * _KINDS + _KIND[data], minlength=n * _KINDS).reshape(n, _KINDS).astype(float)
    length = counts.sum(axis=1)
    words, word_at = word_hashes(texts, fold_case=True)
    # words have no byte positions here; a text's words are spread evenly over its passages
    many = np.diff(word_at)
    spread = np.diff(offsets)
    own = np.repeat(np.arange(len(many)), many)
    place = offsets[own] + (np.arange(len(words)) - word_at[own]) * spread[own] // np.maximum(many[own], 1)
    per = np.bincount(place, minlength=n)
    same = np.zeros(len(words), dtype=bool)
    same[1:] = (words[1:] == words[:-1]) & (place[1:] == place[:-1])
    order = np.lexsort((words, place))
    again = np.zeros(len(words), dtype=bool)
    again[1:] = (words[order][1:] == words[order][:-1]) & (place[order][1:] == place[order][:-1])
    repeats = np.bincount(place[order], weights=again, minlength=n) / np.maximum(per, 1)
    runs = np.bincount(place, weights=same, minlength=n) / np.maximum(per, 1)
    shares = np.sqrt(counts / np.maximum(length, 1)[:, None])
    return np.column_stack([shares, repeats, runs, np.log1p(length / np.maximum(per, 1)), length / PASSAGE_BYTES]), offsets


_SHAPES = {"encode": (FEATURES, HIDDEN), "encode0": (HIDDEN,), "tanh": (HIDDEN, GATE), "sigmoid": (HIDDEN, GATE), "gate": (GATE,), "out": (HIDDEN,), "out0": ()}


@dataclass
class Model:
    """Weights of encoder, gate and output, and the scale of the features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def _forward(self, x: np.ndarray, at: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        h = np.tanh(x @ w["encode"] + w["encode0"])
        t, s = np.tanh(h @ w["tanh"]), 1 / (1 + np.exp(-(h @ w["sigmoid"])))
        logit = (t * s) @ w["gate"]
        own = np.repeat(np.arange(len(at) - 1), np.diff(at))
        e = np.exp(logit - np.maximum.reduceat(logit, at[:-1])[own])
        a = e / np.add.reduceat(e, at[:-1])[own]
        z = np.add.reduceat(a[:, None] * h, at[:-1])
        return {"h": h, "t": t, "s": s, "a": a, "z": z, "own": own, "p": 1 / (1 + np.exp(-(z @ w["out"] + w["out0"])))}

    def scores(self, x: np.ndarray, at: np.ndarray) -> np.ndarray:
        return self._forward((x - self.mean) / self.scale, at)["p"]

    def gradients(self, x: np.ndarray, at: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss, for features that are scaled already."""
        w, f = self.weights, self._forward(x, at)
        d = (f["p"] - y) / len(y)
        dz = d[:, None] * w["out"]
        g = {"out": f["z"].T @ d, "out0": d.sum()}
        down = dz[f["own"]]
        da = (down * f["h"]).sum(axis=1)
        dl = f["a"] * (da - np.add.reduceat(f["a"] * da, at[:-1])[f["own"]])
        g["gate"] = (f["t"] * f["s"]).T @ dl
        dts = dl[:, None] * w["gate"]
        dt, ds = dts * f["s"] * (1 - f["t"]**2), dts * f["t"] * f["s"] * (1 - f["s"])
        g["tanh"], g["sigmoid"] = f["h"].T @ dt, f["h"].T @ ds
        dh = (f["a"][:, None] * down + dt @ w["tanh"].T + ds @ w["sigmoid"].T) * (1 - f["h"]**2)
        g["encode"], g["encode0"] = x.T @ dh, dh.sum(axis=0)
        return g


def train(x: np.ndarray, at: np.ndarray, y: np.ndarray) -> Model:
    """Fit a model to document labels ``y``; the same input gives the same model."""
    draw = np.random.Generator(np.random.PCG64(SEED))
    weights = {k: np.asarray(draw.normal(0, 1 / np.sqrt(max(s[0] if s else 1, 1)), s) * (not k.endswith("0"))) for k, s in _SHAPES.items()}
    model = Model(x.mean(axis=0), x.std(axis=0) + 0.01, weights)
    scaled = (x - model.mean) / model.scale
    first, second = ({k: np.zeros(s) for k, s in _SHAPES.items()} for _ in range(2))
    for step in range(1, STEPS + 1):
        rate = RATE * min(1.0, 2 * (1 - step / (STEPS + 1)))
        for k, g in model.gradients(scaled, at, y).items():
            g = g + DECAY * weights[k]
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.99 * second[k] + 0.01 * g * g
            weights[k] = weights[k] - rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    return model


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, most=_SLICE_BYTES):
        x, at = passages(batch.column("text"))
        yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array([x[lo:hi].astype(np.float32).tobytes() for lo, hi in zip(at[:-1], at[1:])], pa.binary())], names=["label", "passages"])


def _score(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=_SLICE_BYTES):
            scores = model.scores(*passages(batch.column("text"))) if len(batch) else np.zeros(0)
            others = [c for c in batch.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), pa.array(scores)], names=[*others, "score"])
    return run


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: one in four, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> Model:
    """Train on at most ``most`` labelled documents that are not held out.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1, null: not labelled).
    Texts are the only input.  If no document is labelled, nothing speaks against
    any text, and the model scores every one 1.
    """
    known = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    chosen = known.groupBy("doc_id").agg(F.max("quality").cast("double").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text").limit(2 * most)
    rows = sorted((r.label, bytes(r.passages)) for r in sample.mapInArrow(_encode, "label double, passages binary").collect())
    if not rows:
        return Model(np.zeros(FEATURES), np.ones(FEATURES), {k: np.zeros(s) for k, s in _SHAPES.items()} | {"out0": np.asarray(np.inf)})
    parts = [np.frombuffer(p, dtype=np.float32).reshape(-1, FEATURES).astype(float) for _, p in rows]
    return train(np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])]), np.array([label for label, _ in rows]))


def score_quality(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """Score every whole text between 0 and 1 (higher: better).

    Reads ``doc_id`` and ``text``; a null or empty text is one empty passage.
    Returns one row per input row: ``doc_id``, ``held_out``, ``score`` and
    ``predicted`` (1 from ``threshold`` on).
    """
    scored = docs.select("doc_id", "text").mapInArrow(_score(model), "doc_id long, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def _accepted(model: Model, threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=_SLICE_BYTES):
            yield batch.filter(pa.array(model.scores(*passages(batch.column("text"))) >= threshold))
    return run


def accepted(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score ``threshold`` or more, with all their columns."""
    return docs.mapInArrow(_accepted(model, threshold), docs.schema)


def quality_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents, learnt from the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score_quality(docs, fit_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
