"""Near-duplicates by SimHash fingerprints and BK-trees.

A text's fingerprint has 64 bits; each bit is the majority vote of the hashes
of its word shingles. Texts link when their fingerprints differ in few bits,
and linked texts form groups.

Fingerprints are compared in shards. Cut into two blocks more than the bits
that may differ, two linked fingerprints agree in at least two whole blocks,
so they meet in a shard of those that share two blocks. Each shard holds
a BK-tree: a node's children are keyed by their Hamming distance to it, and a
search for fingerprints within a radius follows only the edges whose key is
within that radius of the distance to the node. A shard that grew too large,
as near copies of one text make it, is split by further blocks in the same way,
so no link is lost and no tree is unbounded.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oceangrid.llm.components import connected_components
from oceangrid.llm.tables import materialise, read_documents, text_hash
from oceangrid.llm.tokens import slices

BITS = 64
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
LARGEST_SHARD = 4096


def fingerprint(text: str, shingle: int = 3, seed: int = 42) -> int:
    """The fingerprint of one text, as an unsigned number.

    Words are runs without ASCII white space, A-Z lower-cased. A text of fewer
    words than a shingle is one shingle; one without words has fingerprint 0.
    A bit is set if more than half of the XXH64 hashes have it.
    """
    words = text.encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])[:max(1, len(words) - shingle + 1)]
    ends = ends[min(shingle, len(words)) - 1:] - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], seed) for s, e in zip(starts.tolist(), ends.tolist())], dtype=">u8")
    votes = np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """`doc_id`, `text_hash` and `fingerprint` (its bits as a signed long) of every row; null counts as empty."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 16 << 20):
                marks = [fingerprint(text or "", shingle) for text in part["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["text_hash"], pa.array(np.array(marks, np.uint64).view(np.int64))],
                    names=["doc_id", "text_hash", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), text_hash(F.col("text")).alias("text_hash"),
                       F.col("text").cast("string")).mapInArrow(
        hashed, "doc_id long, text_hash long, fingerprint long")


class BKTree:
    """Numbers arranged by Hamming distance."""

    def __init__(self) -> None:
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []

    def add(self, value: int) -> None:
        self.values.append(value)
        self.children.append({})
        node = 0
        while node < len(self.values) - 1:
            distance = (self.values[node] ^ value).bit_count()
            node = self.children[node].setdefault(distance, len(self.values) - 1)

    def within(self, value: int, radius: int) -> list[int]:
        """Positions of the values at most `radius` bits from `value`."""
        found, ahead = [], [0] if self.values else []
        values, children = self.values, self.children
        while ahead:
            node = ahead.pop()
            distance = (values[node] ^ value).bit_count()
            if distance <= radius:
                found.append(node)
            below = children[node]
            if below:
                ahead += [child for key, child in below.items() if -radius <= key - distance <= radius]
        return found


def shard_links(values: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that connect exactly the values which chains of close neighbours connect.

    Every neighbour is searched, but a link within an already connected group
    is left out, so a shard gives fewer links than it has values.
    """
    tree, parent, links = BKTree(), list(range(len(values))), []

    def top(k: int) -> int:
        while parent[k] != k:
            parent[k] = parent[parent[k]]
            k = parent[k]
        return k

    for at, value in enumerate(values):
        for near in tree.within(value, radius):
            if (a := top(near)) != (b := top(at)):
                parent[b] = a
                links.append((value, values[near]))
        tree.add(value)
    return links


def _blocks(free: list[int], count: int) -> list[int]:
    """Masks that cut the given bit positions into `count` blocks."""
    return [sum(1 << int(bit) for bit in part) for part in np.array_split(free, count)]


def _mask(bits: int) -> Column:
    return F.lit(bits - (1 << BITS) if bits >> (BITS - 1) else bits).cast("long")


def close_links(prints: DataFrame, radius: int = 3, largest: int = LARGEST_SHARD) -> DataFrame:
    """Links (a, b) between distinct fingerprints that connect all within `radius` bits."""
    masks = [a | b for a, b in combinations(_blocks(list(range(BITS)), radius + 2), 2)]
    members = prints.select("fingerprint", F.explode(F.array(*map(_mask, masks))).alias("mask"))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(shard: list[int]) -> list[tuple[int, int]]:
            return shard_links(shard, radius) if len(shard) > 1 else []

        shard, name = [], None
        for batch in batches:
            found = []
            values = batch["fingerprint"].to_numpy().view(np.uint64)
            for mask, part, value in zip(batch["mask"].to_pylist(), batch["part"].to_pylist(), values.tolist()):
                if (mask, part) != name:
                    found += links(shard)
                    shard, name = [], (mask, part)
                shard.append(value)
            yield _link_batch(found)
        yield _link_batch(links(shard))

    result = None
    while True:
        sharded = members.withColumn("part", F.col("fingerprint").bitwiseAND(F.col("mask")))
        splittable = {m: _blocks([b for b in range(BITS) if not m >> b & 1], radius + 1)
                      for m in masks if BITS - m.bit_count() > 2 * (radius + 1)}
        large = materialise(sharded.where(F.col("mask").isin([*map(_mask, splittable)])).groupBy("mask", "part")
                            .agg(F.count("*").alias("n")).where(F.col("n") > largest).drop("n"))
        rest = sharded if large.isEmpty() else sharded.join(large, ["mask", "part"], "left_anti")
        links = (rest.select("mask", "part", "fingerprint").repartition("mask", "part")
                 .sortWithinPartitions("mask", "part", "fingerprint").mapInArrow(searched, "a long, b long"))
        result = links if result is None else result.unionByName(links)
        if rest is sharded:
            return result
        finer = F.create_map(*[x for m, blocks in splittable.items() for x in (
            _mask(m), F.array(*[_mask(m | b) for b in blocks]))])
        members = materialise(sharded.join(large, ["mask", "part"]).select(
            "fingerprint", F.explode(finer[F.col("mask")]).alias("mask")).distinct())
        masks = sorted({m | b for m, blocks in splittable.items() for b in blocks})


def _link_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    ends = np.array(links, dtype=np.uint64).reshape(-1, 2).view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["a", "b"])


def near_duplicates(docs: DataFrame, radius: int = 3, shingle: int = 3) -> DataFrame:
    """`doc_id`, `text_hash`, `fingerprint`, `root` and `component_id` of every row of `docs`.

    `component_id` is the smallest doc_id that links reach, the row's own
    included (null if none of them has an id); `root` is the component's
    smallest fingerprint. Repeated rows and equal texts share a fingerprint,
    and with it a component; so do all texts without words.
    """
    marked = materialise(fingerprints(docs, shingle))
    prints = materialise(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    stars = connected_components(close_links(prints, radius))
    rooted = prints.join(stars, prints["fingerprint"] == stars["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked.join(rooted.join(groups, "root").drop("first_id"), "fingerprint")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal, and the group of near-duplicates it is in."""
    return near_duplicates(read_documents(spark, tables_dir)).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
