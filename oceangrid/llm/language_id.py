"""Language identification by mixtures of languages.

Every language has a distribution over hashed letter 4-grams, counted over its
documents. A document's 4-grams are taken to come from a mixture of languages.
Expectation-maximisation finds the proportions: it shares each 4-gram among
the languages by their present proportions times likelihoods, and sums the
shares. Languages join the mixture one at a time, the most promising first,
and only where the log-likelihood gains more than a penalty, so a text in one
language is not explained by traces of others. The language with the largest
proportion is the prediction, and the proportion its score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oceangrid.llm.features import LETTERS, text_blocks
from oceangrid.llm.tables import id_remainder, read_documents

GRAM = 4
GRAM_BITS = 15
UNKNOWN = "und"
FOUND = "doc_id long, lang_pred string, score double, languages array<string>, proportions array<double>"


def letter_grams(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text of every 4-gram of letters and single spaces within a text."""
    letters = LETTERS[data].astype(np.uint32)
    if len(letters) < 4:
        return np.empty(0, np.uint16), np.empty(0, np.int64)
    space = letters == 32
    gap = space[:-1] & space[1:]
    keep = ~(gap[:-2] | gap[1:-1] | gap[2:])
    for back in (1, 2, 3):  # a gram must not reach into the next text
        at = starts[1:-1] - back
        keep[at[(at >= 0) & (at < len(keep))]] = False
    grams = letters[:-3] | letters[1:-2] << 8 | letters[2:-1] << 16 | letters[3:] << 24
    places = np.flatnonzero(keep)
    hashed = grams[places] * np.uint32(2654435761)
    return (hashed >> np.uint32(32 - GRAM_BITS)).astype(np.uint16), np.searchsorted(starts, places, "right") - 1


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    likelihoods: np.ndarray  # one row per 4-gram bucket, one column per language
    share: np.ndarray  # of the 4-grams learned from
    penalty: float = 4.0

    def mixture(self, grams: np.ndarray) -> np.ndarray:
        """Proportions of the languages in a text with these 4-grams."""
        proportions = np.zeros(len(self.languages))
        if not len(grams):
            proportions[np.argmax(self.share)] = self.share.max()
            return proportions
        distinct, counts = np.unique(grams, return_counts=True)
        likely = self.likelihoods[distinct]
        total = counts.sum()
        chosen = [int(np.argmax(counts @ np.log(likely)))]
        weights = np.ones(1)
        mixed = likely[:, chosen[0]]
        cost = self.penalty * np.log(total + 1)
        while len(chosen) < len(self.languages):
            # how fast the log-likelihood rises as a language joins; its excess
            # over the number of 4-grams bounds all that mixing can still gain
            rise = (counts / mixed) @ likely - total
            rise[chosen] = -np.inf
            if rise.max() <= cost:
                break
            trial = chosen + [int(np.argmax(rise))]
            trial_weights, trial_mixed = self._maximise(likely[:, trial], counts, np.append(0.9 * weights, 0.1))
            if counts @ np.log(trial_mixed / mixed) <= cost:
                break
            chosen, weights, mixed = trial, trial_weights, trial_mixed
        proportions[chosen] = weights
        return proportions

    @staticmethod
    def _maximise(likely: np.ndarray, counts: np.ndarray, weights: np.ndarray,
                  rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
        """Expectation-maximisation of the mixture weights from a starting point."""
        for _ in range(rounds):
            mixed = likely @ weights
            moved = weights * ((counts / mixed) @ likely) / counts.sum()
            settled = np.abs(moved - weights).max() < 1e-4
            weights = moved
            if settled:
                break
        return weights, likely @ weights


def learn_languages(labelled: DataFrame, penalty: float = 4.0, smoothing: float = 0.5) -> LanguageModel:
    """Count the 4-grams of every row (text, lang) of `labelled`; rows without either are left out.

    The driver receives one number per language and bucket, however many rows
    there are.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            names = batch["lang"].dictionary_encode()
            codes, width = names.indices.to_numpy(), 1 << GRAM_BITS
            for rows, starts, data, _ in text_blocks(batch["text"], overlap=GRAM - 1):
                grams, texts = letter_grams(data, starts)
                found = np.bincount(codes[rows[texts]] * width + grams, minlength=len(names.dictionary) * width)
                for name, counts in zip(names.dictionary.to_pylist(), found.reshape(-1, width)):
                    sums[name] = sums.get(name, 0) + counts
        for name, counts in sums.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(counts[used])],
                names=["lang", "bucket", "n"])

    known = labelled.where("text is not null and lang is not null").select(
        F.col("text").cast("string"), F.col("lang").cast("string"))
    table = known.mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(
        F.sum("n").alias("n")).toArrow()
    names = table["lang"].combine_chunks().dictionary_encode()
    languages = sorted(names.dictionary.to_pylist())
    counts = np.zeros((1 << GRAM_BITS, len(languages)))
    column = np.array([languages.index(n) for n in names.dictionary.to_pylist()], dtype=np.int64)
    counts[table["bucket"].to_numpy(), column[names.indices.to_numpy()]] = table["n"].to_numpy()
    smooth = counts + smoothing
    return LanguageModel(languages, smooth / smooth.sum(axis=0), counts.sum(axis=0) / max(1, counts.sum()), penalty)


def _mixtures(texts: pa.Array, lettered: list[bool], model: LanguageModel) -> Iterator[list[tuple[float, str]]]:
    """The languages of each text with their proportions, the largest first; none for `und`."""
    for row, grams in groupby(_grams_of_rows(texts), itemgetter(0)):
        if lettered[row] and model.languages:
            mix = model.mixture(np.concatenate([part for _, part in grams])).tolist()
            yield sorted(((min(1.0, p), name) for p, name in zip(mix, model.languages) if p > 0), reverse=True)
        else:
            yield []


def _grams_of_rows(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Every row with its 4-grams, a long text in several parts."""
    for rows, starts, data, _ in text_blocks(texts, overlap=GRAM - 1):
        grams, owner = letter_grams(data, starts)
        yield from zip(rows.tolist(), np.split(grams, np.searchsorted(owner, np.arange(1, len(rows)))))


def _lettered() -> Column:
    return F.coalesce(F.col("text").cast("string").rlike(r"\p{L}"), F.lit(False))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """`doc_id`, `lang_pred`, `score`, and all `languages` found with their `proportions`, of every row.

    Texts that are null or have no letter are `und` with score 0. Letters too
    few for a 4-gram give the commonest language, with its share as score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 2^15 numbers per language

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mixtures = list(_mixtures(batch["text"], batch["lettered"].to_pylist(), shared.value))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([m[0][1] if m else UNKNOWN for m in mixtures], pa.string()),
                 pa.array([m[0][0] if m else 0.0 for m in mixtures], pa.float64()),
                 pa.array([[name for _, name in m] for m in mixtures], pa.list_(pa.string())),
                 pa.array([[p for p, _ in m] for m in mixtures], pa.list_(pa.float64()))],
                names=["doc_id", "lang_pred", "score", "languages", "proportions"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text"),
                       _lettered().alias("lettered")).mapInArrow(identify, FOUND)


def keep_identified(docs: DataFrame, model: LanguageModel, least: float = 0.5) -> DataFrame:
    """The rows of `docs` in an identified language, with their own columns.

    Rows without letters go, and so do mixtures in which no language makes up
    the share `least` of the text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("boolean")
    def identified(texts: pa.Array, lettered: pa.Array) -> pa.Array:
        mixtures = _mixtures(texts, lettered.to_pylist(), shared.value)
        return pa.array([len(m) == 1 or len(m) > 1 and m[0][0] >= least for m in mixtures], pa.bool_())

    return docs.where(identified(F.col("text").cast("string"), _lettered()))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document.

    A fixed quarter of the documents, by a hash of their id, is held out of learning.
    """
    docs = read_documents(spark, tables_dir)
    held_out = id_remainder(F.col("doc_id"), 4) == 2
    found = identify_languages(docs, learn_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages", "proportions")
