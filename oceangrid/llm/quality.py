"""Text quality from random-indexing word vectors and a small neural network.

Every word owns a fixed random index vector with few non-zero entries. A
word's meaning vector is the sum of the index vectors of the words that stand
near it, over all documents, so words used alike get alike vectors, at a fixed
size and in one pass. A document is the average of its words' vectors. A
network with one hidden layer classifies it, and a temperature fitted on rows
that the network did not see makes its probabilities honest.

Words here are runs of letters, of digits or of punctuation, case kept, since
stray symbols and shouting are what poor text is made of.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oceangrid.llm.features import Hasher, buckets, runs, text_blocks
from oceangrid.llm.labelled import labelled_sample
from oceangrid.llm.tables import id_remainder, read_documents
from oceangrid.sources.tables import table_path

WORD_BITS = 14
SIZE = 48
NON_ZERO = 2
WINDOW = 2
TRAINING_ROWS = 50_000


def index_vectors(seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the non-zero entries of every word bucket's index vector."""
    random = np.random.default_rng(seed)
    places = np.argsort(random.random((1 << WORD_BITS, SIZE)), axis=1)[:, :NON_ZERO]
    return places, random.choice([-1.0, 1.0], places.shape)


def words_of(data: np.ndarray, starts: np.ndarray, hasher: Hasher) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text of every word."""
    begins, ends, texts = runs(data, starts)
    return buckets(hasher.stretches(hasher.sums(data), begins, ends), WORD_BITS), texts


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Vectors of length 1 for all word buckets, from the whole text of every row."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, signs = index_vectors()
        hasher = Hasher(4 << 20)
        sums = np.zeros((1 << WORD_BITS) * SIZE)
        words = np.empty(0, np.int64)
        for batch in batches:
            for _, starts, data, before in text_blocks(batch["text"], 4 << 20):
                last = words[-WINDOW:] if before else words[:0]  # a long text goes on
                words, texts = words_of(data, starts, hasher)
                words, texts = np.append(last, words), np.append(np.zeros(len(last), np.int64), texts)
                for apart in range(1, WINDOW + 1):
                    near = texts[apart:] == texts[:-apart]
                    near[:max(0, len(last) - apart)] = False  # counted with the part before
                    left, right = words[:-apart][near], words[apart:][near]
                    for k in range(NON_ZERO):
                        for word, other in ((left, right), (right, left)):
                            sums += np.bincount(word * SIZE + places[other, k], signs[other, k], len(sums))
        sums = sums.reshape(-1, SIZE)
        used = np.flatnonzero(sums.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int32()), *(pa.array(column) for column in sums[used].T)],
            names=["word", *(f"x{k}" for k in range(SIZE))])

    columns = [f"x{k}" for k in range(SIZE)]
    table = docs.select(F.col("text").cast("string")).mapInArrow(
        gather, "word int, " + ", ".join(f"{c} double" for c in columns)).groupBy("word").agg(
        *[F.sum(c).alias(c) for c in columns]).toArrow()
    vectors = np.zeros((1 << WORD_BITS, SIZE))
    vectors[table["word"].to_numpy()] = np.stack([table[c].to_numpy() for c in columns], axis=1)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def pool(texts: pa.Array, vectors: np.ndarray, hasher: Hasher) -> np.ndarray:
    """The average word vector of each text; zero without words."""
    total, count = np.zeros((len(texts), SIZE)), np.zeros(len(texts))
    for rows, starts, data, _ in text_blocks(texts):
        words, owner = words_of(data, starts, hasher)
        if len(words):
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            total[rows[owner[first]]] += np.add.reduceat(vectors[words], first, axis=0)
            count[rows] += np.bincount(owner, minlength=len(rows))
    return total / np.maximum(count, 1)[:, None]


@dataclass(frozen=True)
class QualityNetwork:
    """A network with one hidden layer over standardised inputs, and its temperature."""

    centre: np.ndarray
    spread: np.ndarray
    inner: np.ndarray
    inner_offset: np.ndarray
    outer: np.ndarray
    outer_offset: float
    temperature: float = 1.0

    def hidden(self, pooled: np.ndarray) -> np.ndarray:
        return np.tanh((pooled - self.centre) / self.spread @ self.inner + self.inner_offset)

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        return self.hidden(pooled) @ self.outer + self.outer_offset

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(pooled) / self.temperature, -50, 50)))


def train(pooled: np.ndarray, labels: np.ndarray, width: int = 32, epochs: int = 60, batch: int = 128,
          rate: float = 0.003, decay: float = 1e-4, seed: int = 0) -> QualityNetwork:
    """Fit the network with Adam on four fifths of the rows, and its temperature on the rest."""
    random = np.random.default_rng(seed)
    if len(set(labels.tolist())) < 2:  # nothing to tell apart
        zero = np.zeros(pooled.shape[1])
        return QualityNetwork(zero, zero + 1, np.zeros((len(zero), width)), np.zeros(width), np.zeros(width),
                              1.0 if labels.all() else -1.0)
    order = random.permutation(len(labels))
    held, fit = order[:len(order) // 5], order[len(order) // 5:]
    centre, spread = pooled[fit].mean(axis=0), pooled[fit].std(axis=0) + 1e-6
    inputs = (pooled - centre) / spread
    weights = [random.normal(0, inputs.shape[1] ** -0.5, (inputs.shape[1], width)), np.zeros(width),
               random.normal(0, width ** -0.5, width), np.zeros(1)]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    time = 0
    for _ in range(epochs):
        random.shuffle(fit)
        for at in range(0, len(fit), batch):
            rows = fit[at:at + batch]
            hidden = np.tanh(inputs[rows] @ weights[0] + weights[1])
            error = (1 / (1 + np.exp(-(hidden @ weights[2] + weights[3]))) - labels[rows]) / len(rows)
            back = np.outer(error, weights[2]) * (1 - hidden ** 2)
            slopes = [inputs[rows].T @ back + decay * weights[0], back.sum(axis=0),
                      hidden.T @ error + decay * weights[2], error.sum(keepdims=True)]
            time += 1
            for w, m, v, slope in zip(weights, first, second, slopes):
                m += 0.1 * (slope - m)
                v += 0.001 * (slope ** 2 - v)
                w -= rate * (m / (1 - 0.9 ** time)) / (np.sqrt(v / (1 - 0.999 ** time)) + 1e-8)
    network = QualityNetwork(centre, spread, weights[0], weights[1], weights[2], float(weights[3][0]))
    if not len(held):
        return network
    logits, signs = network.logits(pooled[held]), 2 * labels[held] - 1
    temperatures = np.geomspace(0.25, 8, 61)
    losses = [np.logaddexp(0, -signs * logits / t).mean() for t in temperatures]
    return QualityNetwork(centre, spread, weights[0], weights[1], weights[2], float(weights[3][0]),
                          float(temperatures[np.argmin(losses)]))


def learn_quality(sample: DataFrame, vectors: np.ndarray) -> QualityNetwork:
    """Train on `sample` (text, label), a table of bounded size; the driver receives one pooled vector a row."""
    shared = sample.sparkSession.sparkContext.broadcast(vectors)  # 2^14 vectors of 48 numbers

    def pooled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["label"], pa.array(list(pool(batch["text"], shared.value, hasher)), pa.list_(pa.float64()))],
                names=["label", "vector"])

    table = sample.select("text", "label").mapInArrow(pooled, "label int, vector array<double>").toArrow()
    inputs = table["vector"].combine_chunks().flatten().to_numpy().reshape(-1, SIZE)
    labels = table["label"].to_numpy()
    order = np.lexsort((*inputs.T[:4], labels))  # one that doesn't depend on the tasks
    return train(inputs[order], labels[order])


def score_quality(docs: DataFrame, vectors: np.ndarray, network: QualityNetwork) -> DataFrame:
    """`doc_id` and `score` (0 to 1, higher is better) of every row; texts without words count as a zero vector."""
    shared = docs.sparkSession.sparkContext.broadcast((vectors, network))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, network = shared.value
        hasher = Hasher()
        for batch in batches:
            scores = network.probabilities(pool(batch["text"], vectors, hasher))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores)], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        score, "doc_id long, score double")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality; a fixed third of the ids is held out of learning."""
    docs = read_documents(spark, tables_dir)
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    held_out = id_remainder(F.col("doc_id"), 3) == 1
    vectors = word_vectors(docs)
    network = learn_quality(labelled_sample(docs, labels, "quality", ~held_out, TRAINING_ROWS), vectors)
    return score_quality(docs, vectors, network).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
