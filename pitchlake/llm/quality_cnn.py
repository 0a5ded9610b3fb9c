"""Document quality by a byte-level convolutional network.

A text is read as UTF-8 bytes in overlapping chunks that cover all of it. Learned filters slide over
each chunk and keep their largest answer there (max pooling); a small layer turns these answers into
evidence for and against the chunk, and the document's probability combines the chunks' mean and
worst evidence. Numpy trains the network on a bounded sample of labelled documents and applies it
to Arrow batches inside Spark tasks, so a text never leaves its task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from pitchlake.llm.textbytes import held_out, text_buffer, text_steps

#: Labelled documents, characters of all of them, and characters of one that training reads at most. Documents
#: beyond that are left out whole. Scoring has no such bound.
TRAIN_DOCUMENTS = 4000
TRAIN_CHARS = 80_000_000
TRAIN_LONGEST = 1_000_000
KEEP_FROM = 0.3

CHUNK, HOP = 256, 192          # bytes of a chunk; bytes from one chunk's start to the next
WIDTH, STRIDE = 12, 4          # bytes that a filter sees; bytes from one sight to the next
CODES, FILTERS, HIDDEN = 6, 32, 16
SIGHTS = (CHUNK - WIDTH) // STRIDE + 1


@dataclass
class QualityNetwork:
    """Weights: byte codes, filters over WIDTH bytes, a hidden layer for chunks, and the last layer."""

    weights: dict[str, np.ndarray]

    def chunk_maxima(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Largest answer of each filter in each chunk, and the sight that gave it."""
        w = self.weights
        sights = starts[:, None] + STRIDE * np.arange(SIGHTS)
        seen = data[sights[:, :, None] + np.arange(WIDTH)]
        coded = w["codes"][seen].reshape(-1, WIDTH * CODES)
        answers = (coded @ w["filters"]).reshape(len(starts), SIGHTS, FILTERS)
        best = answers.argmax(1)
        return np.take_along_axis(answers, best[:, None], 1)[:, 0] + w["filter_bias"], best

    def score(self, data: np.ndarray, ends: np.ndarray, step: int = 2048) -> np.ndarray:
        """Probabilities of good quality for texts that lie end to end in ``data``."""
        w = self.weights
        padded, starts, owner = chunked(data, ends)
        evidence = np.empty((len(starts), 2), np.float32)
        for k in range(0, len(starts), step):
            top, _ = self.chunk_maxima(padded, starts[k:k + step])
            hidden = np.maximum(np.maximum(top, 0) @ w["hidden"] + w["hidden_bias"], 0)
            evidence[k:k + step] = hidden @ w["out"]
        first = np.searchsorted(owner, np.arange(len(ends) - 1))
        mean = np.add.reduceat(evidence[:, 0], first) / np.diff(np.append(first, len(starts)))
        worst = np.minimum.reduceat(evidence[:, 1], first)
        return sigmoid((mean + worst + w["bias"][0]).astype(np.float64))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def chunked(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Zero-padded bytes, the start of each chunk in them, and the text that each chunk is of.

    Chunks overlap and cover their whole text; an empty text has one chunk of zeros.
    """
    sizes = np.diff(ends)
    count = np.maximum(1, -(-(sizes - CHUNK) // HOP) + 1)
    room = (count - 1) * HOP + CHUNK
    begin = np.concatenate([[0], np.cumsum(room)])
    padded = np.zeros(begin[-1], np.uint8)
    padded[np.arange(len(data)) + np.repeat(begin[:-1] - ends[:-1], sizes)] = data
    owner = np.repeat(np.arange(len(sizes)), count)
    order = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    return padded, begin[owner] + order * HOP, owner


def train_network(texts: list[bytes], labels: np.ndarray, epochs: int = 14, batch: int = 64,
                  rate: float = 4e-3, seed: int = 1) -> QualityNetwork:
    """Fit the network by Adam on the log loss, where a good document weighs as much as two poor ones.

    Without labels the network answers 0.5 for every text.
    """
    rng = np.random.default_rng(seed)
    normal = lambda *shape: rng.normal(0, np.sqrt(2 / shape[0]), shape).astype(np.float32)
    w = {"codes": rng.normal(0, 0.5, (256, CODES)).astype(np.float32), "filters": normal(WIDTH * CODES, FILTERS),
         "filter_bias": np.zeros(FILTERS, np.float32), "hidden": normal(FILTERS, HIDDEN),
         "hidden_bias": np.zeros(HIDDEN, np.float32), "out": normal(HIDDEN, 2) * 0, "bias": np.zeros(1, np.float32)}
    net = QualityNetwork(w)
    if not len(texts):
        return net
    w["out"] = normal(HIDDEN, 2) * 0.3
    weight = np.where(labels == 1, 1.0, 0.5)
    first = {k: np.zeros_like(v) for k, v in w.items()}
    second = {k: np.zeros_like(v) for k, v in w.items()}
    steps, total = 0, epochs * -(-len(texts) // batch)
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for k in range(0, len(order), batch):
            rows = order[k:k + batch]
            steps += 1
            for name, slope in _slopes(net, [texts[i] for i in rows], labels[rows], weight[rows]).items():
                first[name] += 0.1 * (slope - first[name])
                second[name] += 0.01 * (slope * slope - second[name])
                scale = rate * (1 - steps / total) / (1 - 0.9 ** steps) * np.sqrt(1 - 0.99 ** steps)
                w[name] -= (scale * first[name] / (np.sqrt(second[name]) + 1e-7)).astype(np.float32)
    return net


def _slopes(net: QualityNetwork, texts: list[bytes], labels: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
    """Gradient of the weighted log loss. Max pooling passes it to the winning sights only."""
    w = net.weights
    ends = np.concatenate([[0], np.cumsum([len(x) for x in texts])]).astype(np.int64)
    data, starts, owner = chunked(np.frombuffer(b"".join(texts), np.uint8), ends)
    top, best = net.chunk_maxima(data, starts)
    active = np.maximum(top, 0)
    hidden = np.maximum(active @ w["hidden"] + w["hidden_bias"], 0)
    evidence = hidden @ w["out"]
    first = np.searchsorted(owner, np.arange(len(texts)))
    count = np.diff(np.append(first, len(starts)))
    worst = np.minimum.reduceat(evidence[:, 1], first)
    score = sigmoid(np.add.reduceat(evidence[:, 0], first) / count + worst + w["bias"][0])
    error = ((score - labels) * weight / len(texts)).astype(np.float32)
    at_worst = evidence[:, 1] == worst[owner]
    d_evidence = np.stack([(error / count)[owner], error[owner] * at_worst], 1).astype(np.float32)
    d_hidden = d_evidence @ w["out"].T * (hidden > 0)
    d_top = d_hidden @ w["hidden"].T * (top > 0)
    seen = data[(starts[:, None] + STRIDE * best)[:, :, None] + np.arange(WIDTH)]
    coded = w["codes"][seen].reshape(len(starts), FILTERS, WIDTH * CODES)
    d_codes = (d_top[:, :, None] * w["filters"].T).reshape(-1, CODES)
    codes = np.stack([np.bincount(seen.ravel(), d_codes[:, c], 256) for c in range(CODES)], 1)
    return {"codes": codes, "filters": np.einsum("cfk,cf->kf", coded, d_top, optimize=True),
            "filter_bias": d_top.sum(0), "hidden": active.T @ d_hidden, "hidden_bias": d_hidden.sum(0),
            "out": hidden.T @ d_evidence, "bias": np.array([error.sum()])}


def training_sample(documents: DataFrame, labels: DataFrame, label: str, most: int, most_chars: int) -> list[Row]:
    """At most ``most`` labelled documents outside the held-out fifth, half with each label if there are enough.

    The same on every run. Rows have the whole ``text``, ``lang`` and ``label``. A repeated document counts once;
    documents without text or label are left out, and so are those over TRAIN_LONGEST or beyond ``most_chars`` in all.
    """
    marked = (labels.where(F.col(label).isin(0, 1) & ~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max(label).alias("label")))
    marked = reduce(DataFrame.unionAll, (marked.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id")
                                         .limit(most // 2) for k in (0, 1)))
    own = documents.where("text is not null")
    sizes = (own.select("doc_id", F.length("text").alias("size")).join(F.broadcast(marked), "doc_id").groupBy("doc_id", "label")
             .agg(F.max("size").alias("size")).orderBy(F.xxhash64("doc_id"), "doc_id").toArrow())
    chosen, total = [], 0
    for size in sizes.column("size").to_pylist():
        chosen.append(size <= TRAIN_LONGEST and total + size <= most_chars)
        total += size * chosen[-1]
    # An Arrow table becomes rows without Python workers, which would stay in the executors' memory.
    marked = documents.sparkSession.createDataFrame(sizes.drop_columns("size").filter(pa.array(chosen, pa.bool_())), marked.schema)
    first = F.min(F.struct("text", "lang")).alias("first")
    return (own.join(F.broadcast(marked), "doc_id").groupBy("doc_id", "label").agg(first)
            .orderBy("doc_id").select("first.*", "label").collect())


def fit_quality(documents: DataFrame, labels: DataFrame, most: int = TRAIN_DOCUMENTS) -> QualityNetwork:
    """Train on a bounded sample of ``labels.quality``; see ``training_sample`` for what it holds."""
    rows = training_sample(documents, labels, "quality", most, TRAIN_CHARS)
    return train_network([r.text.encode() for r in rows], np.array([r.label for r in rows], float))


def score_quality(documents: DataFrame, network: QualityNetwork, keep_from: float = KEEP_FROM) -> DataFrame:
    """Add ``quality_score`` (0 to 1) and ``quality_kept`` to every document, from its whole text.

    Null and empty texts are scored as a chunk of zeros; other columns stay as they are, but a
    column of either new name is replaced. Repeated rows get equal scores.
    """
    sent = documents.sparkSession.sparkContext.broadcast(network.weights)
    own = documents.drop("quality_score", "quality_kept")
    schema = own.select("*", F.lit(0.0).alias("quality_score")).schema

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = QualityNetwork(sent.value)
        for rows in text_steps(batches):
            found = pa.array(net.score(*text_buffer(rows.column("text"))))
            yield pa.RecordBatch.from_arrays([*rows.columns, found], [*rows.schema.names, "quality_score"])

    return own.mapInArrow(score, schema).withColumn("quality_kept", F.col("quality_score") >= keep_from)
