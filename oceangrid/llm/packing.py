"""Packing tokenised documents into training sequences by vector best-fit.

A sequence has three capacities: tokens, documents, and attention cost (the
sum of its documents' squared lengths, which is what attention within
documents costs). Pieces are placed from the longest to the shortest. Among the
open sequences that can take a piece under every constraint, the one chosen
either is left with the smallest weighted norm of what remains of its
capacities (`norm`), or has the largest weighted dot product of its remaining
capacities and the piece's demands (`dot`).

Pieces are packed in parallel groups. A group wastes at most about one
sequence, out of thousands.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oceangrid.llm.tables import groups_for, materialise, read_documents
from oceangrid.llm.tokens import encode, slices

SEQUENCE_TOKENS = 2048
GROUP_PIECES = 10_000
SLICE_BYTES = 8 << 20
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


@dataclass(frozen=True)
class Capacity:
    """What one sequence can hold, and how much each capacity counts in choosing one.

    By default only tokens bind: no sequence of `tokens` tokens can hold more
    documents than tokens, nor cost more than one document filling it.
    """

    tokens: int = SEQUENCE_TOKENS
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)
    rule: str = "norm"

    def limits(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens,
                         self.attention or self.tokens ** 2], dtype=np.float64)


def best_fit(lengths: np.ndarray, capacity: Capacity) -> np.ndarray:
    """The sequence (numbered from 0) of each piece. A piece that no empty sequence can take is an error."""
    limits, weights = capacity.limits(), np.array(capacity.weights)
    place = np.empty(len(lengths), dtype=np.int64)
    order = np.argsort(-lengths, kind="stable")
    shortest = lengths.min(initial=capacity.tokens)
    free = np.empty((len(lengths) + 1, 3))
    names = np.empty(len(lengths) + 1, dtype=np.int64)
    opened = used = closed = 0
    for at in order:
        length = float(lengths[at])
        need = np.array([length, 1.0, length * length])
        if (need > limits).any():
            raise ValueError(f"a piece of {lengths[at]} tokens exceeds the capacity of an empty sequence")
        room = free[:used]
        able = np.flatnonzero((room >= need).all(axis=1)) if length <= capacity.tokens - shortest else []
        if len(able):
            left = room[able]
            if capacity.rule == "dot":
                chosen = able[np.argmax((left * need / limits ** 2) @ weights)]
            else:
                chosen = able[np.argmin((((left - need) / limits) ** 2) @ weights)]
        else:
            chosen, used = used, used + 1
            free[chosen], names[chosen] = limits, opened
            opened += 1
        free[chosen] -= need
        place[at] = names[chosen]
        if free[chosen, 0] < shortest:
            closed += 1
            if closed > 64 and 2 * closed > used:
                still = np.flatnonzero(free[:used, 0] >= shortest)
                free[:len(still)], names[:len(still)] = free[still], names[still]
                used, closed = len(still), 0
    return place


def token_pieces(docs: DataFrame, definition: str, longest: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every document's ids, ended by id 0 and cut into pieces of at most `longest` tokens.

    Returns `doc_id`, `piece` (from 0), `start` (ids of the document before
    the piece), `length` and `ids_crc32` (of the ids as little-endian 32-bit
    numbers). A null or empty text is the single id 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)  # one tokenizer file, a few MB

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                ids, bounds = encode(part["text"], shared.value)
                sizes = np.diff(bounds) + 1
                ended = np.insert(ids, bounds[1:], 0)
                first = np.concatenate([[0], np.cumsum(sizes)[:-1]])
                pieces = -(-sizes // longest)
                row = np.repeat(np.arange(len(sizes)), pieces)
                number = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = number * longest
                length = np.minimum(longest, sizes[row] - start)
                content, begins = memoryview(ended.astype("<u4")).cast("B"), 4 * (first[row] + start)
                sums = [zlib.crc32(content[b:e]) for b, e in zip(begins.tolist(), (begins + 4 * length).tolist())]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(pa.array(row)), pa.array(number, pa.int32()), pa.array(start),
                     pa.array(length), pa.array(sums, pa.int64())],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


def pack(pieces: DataFrame, rows: int, capacity: Capacity = Capacity(),
         per_group: int = GROUP_PIECES) -> DataFrame:
    """`pieces` (as from `token_pieces`) with their `sequence_id` and `offset` in it.

    `rows` is about the number of pieces; it sets how many groups are packed
    in parallel. Pieces of equal length are placed in order of document and
    piece, so equal input gives equal sequences.
    """
    groups = groups_for(rows, per_group)

    def packed(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("piece", "ascending"), ("ids_crc32", "ascending")])
        lengths = table["length"].to_numpy()
        sequence = best_fit(lengths, capacity)
        order = np.argsort(sequence, kind="stable")
        ends = np.cumsum(lengths[order])
        begins = ends - lengths[order]
        firsts = np.searchsorted(sequence[order], sequence[order], "left")
        offset = np.empty(len(order), dtype=np.int64)
        offset[order] = begins - begins[firsts]
        return (table.drop_columns(["_group"])
                .append_column("sequence_id", pa.array(sequence + (key[0].as_py() << 32)))
                .append_column("offset", pa.array(offset)))

    group = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups))
    return (pieces.withColumn("_group", group).groupBy("_group")
            .applyInArrow(packed, f"{PIECES}, sequence_id long, offset long"))


def pack_table(docs: DataFrame, tokenizer_path: str | None = None, capacity: Capacity = Capacity()) -> DataFrame:
    """The packed pieces of every document of `docs`; the tokenizer file defaults to the one in TOKENIZER_DIR."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    pieces = materialise(token_pieces(docs, definition, capacity.tokens))
    return pack(pieces, pieces.count(), capacity)


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in as few sequences of at most 2,048 tokens as best-fit finds."""
    return pack_table(read_documents(spark, tables_dir))
