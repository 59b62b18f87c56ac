"""Toxicity scores from subword embeddings.

A text is the bag of the letter 4- to 6-grams of its words, word edges
included. Each n-gram's bucket has an embedding; their average feeds a linear
softmax, and embeddings and softmax are trained together. A misspelt or
compound insult that was never seen still shares most n-grams with those that
were.

Averages of short texts rest on few n-grams, so every average also counts
`PADDING` n-grams with embedding zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oceangrid.llm.features import LETTERS, Hasher, buckets, text_blocks
from oceangrid.llm.labelled import labelled_sample
from oceangrid.llm.tables import id_remainder, read_documents
from oceangrid.sources.tables import table_path

GRAM_SIZES = (4, 5, 6)
GRAM_BITS = 16
PADDING = 200
TRAINING_ROWS = 6_000


def word_grams(data: np.ndarray, starts: np.ndarray, hasher: Hasher) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text of every n-gram that lies within one word and its edges."""
    letters = LETTERS[data]
    sums = hasher.sums(letters)
    spaces = np.concatenate([[0], np.cumsum(letters == 32)])
    found, texts = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for size in GRAM_SIZES:
        count = len(letters) - size + 1
        if count < 1:
            continue
        whole = spaces[size - 1:size - 1 + count] == spaces[1:count + 1]  # no space but at the ends
        for back in range(1, size):
            at = starts[1:-1] - back
            whole[at[(at >= 0) & (at < count)]] = False
        at = np.flatnonzero(whole)
        found.append(buckets(hasher.stretches(sums, at, at + size), GRAM_BITS))
        texts.append(np.searchsorted(starts, at, "right") - 1)
    return np.concatenate(found), np.concatenate(texts)


@dataclass(frozen=True)
class SubwordModel:
    """Embeddings (one row per bucket), softmax weights (one column per class) and their offsets."""

    embeddings: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def pulls(self) -> np.ndarray:
        """How much one n-gram of each bucket adds to the toxic side of the softmax, before averaging.

        The softmax is linear, so applying it to every embedding once gives the
        same as applying it to each text's average.
        """
        return self.embeddings @ (self.weights[:, 1] - self.weights[:, 0])


def train(grams: list[np.ndarray], counts: list[np.ndarray], labels: np.ndarray, size: int = 8,
          visits: int = 80_000, rate: float = 0.1, scale: float = 100.0, least_texts: int = 5,
          positive_weight: float = 2.0, dropout: float = 0.5, seed: int = 0) -> SubwordModel:
    """Fit embeddings and softmax by stochastic gradient descent, one text at a time.

    Every text is visited 6 to 60 times, `visits` altogether where that allows.
    Averages are multiplied by `scale` for well-sized steps. Half of a text's
    n-grams are dropped at each visit, and n-grams of fewer than `least_texts`
    texts keep the embedding zero, so single texts are not learned by heart.
    """
    random = np.random.default_rng(seed)
    texts = np.zeros(1 << GRAM_BITS, dtype=np.int64)
    for gram in grams:  # each n-gram once a text
        texts[gram] += 1
    common = texts >= least_texts
    embeddings = random.normal(0, 0.01, (1 << GRAM_BITS, size)) * common[:, None]
    weights, offsets = random.normal(0, 0.5, (size, 2)), np.zeros(2)
    shares = [(c * (scale / (c.sum() + PADDING))).astype(np.float32) for c in counts]
    kept = [common[g] for g in grams]
    grams, shares = [g[k] for g, k in zip(grams, kept)], [s[k] for s, k in zip(shares, kept)]
    epochs = min(60, max(6, visits // max(1, len(labels))))
    for epoch in range(epochs if len(set(labels.tolist())) > 1 else 0):
        step = rate * (1 - epoch / epochs)
        for k in random.permutation(len(labels)):
            stay = random.random(len(grams[k])) > dropout
            gram, share = grams[k][stay], shares[k][stay] / (1 - dropout)
            hidden = share @ embeddings[gram]
            scores = hidden @ weights + offsets
            error = np.exp(scores - scores.max())
            error /= error.sum()
            error[labels[k]] -= 1
            error *= positive_weight if labels[k] else 1.0
            back = weights @ error
            weights -= 0.1 * step * np.outer(hidden, error)
            offsets -= 0.1 * step * error
            embeddings[gram] -= step * np.outer(share, back)
    if len(set(labels.tolist())) < 2:  # nothing to tell apart
        offsets = np.array([0.0, 1.0 if labels.any() else -1.0])
        embeddings = np.zeros_like(embeddings)
    return SubwordModel(embeddings * scale, weights, offsets)


def learn_toxicity(sample: DataFrame) -> SubwordModel:
    """Train on `sample` (text, label), a table of bounded size; the driver receives its n-gram counts."""

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            found = [[] for _ in range(len(batch))]
            for rows, starts, data, _ in text_blocks(batch["text"]):
                grams, texts = word_grams(data, starts, hasher)
                order = np.argsort(texts, kind="stable")
                for row, part in zip(rows, np.split(grams[order], np.cumsum(np.bincount(texts, minlength=len(rows)))[:-1])):
                    found[row].append(part)
            counted = [np.unique(np.concatenate(parts or [np.empty(0, np.int64)]), return_counts=True) for parts in found]
            yield pa.RecordBatch.from_arrays(
                [batch["label"], pa.array([g.astype("<u2").tobytes() for g, _ in counted], pa.binary()),
                 pa.array([n.astype("<u4").tobytes() for _, n in counted], pa.binary())],
                names=["label", "grams", "counts"])

    table = sample.select("text", "label").mapInArrow(bags, "label int, grams binary, counts binary").toArrow()
    # in an order that doesn't depend on the tasks
    rows = sorted(zip(*(column.to_pylist() for column in table.columns)))
    return train([np.frombuffer(g, "<u2") for _, g, _ in rows], [np.frombuffer(n, "<u4") for _, _, n in rows],
                 np.array([label for label, _, _ in rows], np.int64))


def score_toxicity(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """`doc_id` and `score` (0 to 1) of every row; null and empty texts get what the offsets alone say."""
    shared = docs.sparkSession.sparkContext.broadcast(  # one number per bucket
        (model.pulls(), float(model.offsets[1] - model.offsets[0])))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pulls, offset = shared.value
        hasher = Hasher()
        for batch in batches:
            total, count = np.zeros(len(batch)), np.zeros(len(batch))
            for rows, starts, data, _ in text_blocks(batch["text"]):
                grams, texts = word_grams(data, starts, hasher)
                total[rows] += np.bincount(texts, pulls[grams], len(rows))
                count[rows] += np.bincount(texts, minlength=len(rows))
            scores = 1 / (1 + np.exp(-np.clip(total / (count + PADDING) + offset, -50, 50)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores)], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        score, "doc_id long, score double")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity; a fixed fifth of the ids is held out of learning."""
    docs = read_documents(spark, tables_dir)
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    held_out = id_remainder(F.col("doc_id"), 5) == 0
    model = learn_toxicity(labelled_sample(docs, labels, "toxic", ~held_out, TRAINING_ROWS))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
