"""Removing passages that occur elsewhere in the corpus, found with suffix arrays.

A byte goes if any string of `LENGTH` bytes that covers it starts anywhere else
in the corpus as well. No suffix array could hold the corpus, so the strings
are first brought together where equals must meet:

1. Every string has an anchor: the smallest hash among its 100-byte grams.
   Neighbouring strings mostly share one, so a text falls into segments, one per
   anchor. Equal strings have equal anchors.
2. Anchors that occur once in the corpus cannot belong to repeats. Those that
   occur again are marked in a bitmap, where a false mark costs work, never
   correctness. When they are too many for the bitmap, segments meet them in a
   shuffle instead.
3. The segments left are counted by digest. Those that occur twice are repeats
   as a whole. Only where different segments share an anchor are their bytes
   cut out and shuffled by anchor, and a suffix array puts equal strings side by
   side. Of equal segments, one document sends the bytes, however many hold them.
4. The spans found return to their documents, which are cut.

An anchor whose different segments have very many bytes, such as a common phrase
in ever new surroundings, is not gathered in one task. Its strings are counted
by a 128-bit hash instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oceangrid.llm.features import MIX, Hasher, text_blocks
from oceangrid.llm.suffix_array import suffix_array
from oceangrid.llm.tables import broadcast_arrays_if_small, materialise, read_documents, text_hash
from oceangrid.operators.joins import broadcast_if_small

LENGTH = 200
GRAM = 100
MAP_BITS = 27
ARRAY_BYTES = 1 << 14
MOST_BYTES = 1 << 19  # of the segments of one anchor that share a suffix array
BROADCAST_BYTES = 64 << 20
PLACE_BITS = np.uint64(20)  # a block has at most 2^20 bytes


def segments(data: np.ndarray, starts: np.ndarray, hasher: Hasher, length: int) -> tuple[np.ndarray, ...]:
    """Anchor, first byte, end, text and number of anchor places of every segment.

    A segment covers all strings of `length` bytes that share an anchor and
    follow one another within a text.
    """
    window = length - GRAM + 1
    if len(data) < length:
        return (np.empty(0, np.uint64),) + (np.empty(0, np.int64),) * 4
    sums = hasher.sums(data)
    count = len(data) - GRAM + 1
    grams = (sums[GRAM:] - sums[:-GRAM]) * hasher.down[:count] * MIX
    grams = (grams ^ grams >> np.uint64(32)) * MIX
    # hash and place in one number, so that a minimum also says where it is
    least = (grams >> PLACE_BITS << PLACE_BITS) | np.arange(count, dtype=np.uint64)
    width = 1
    while 2 * width <= window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < window:
        least = np.minimum(least[:len(least) - (window - width)], least[window - width:])
    places = (least & np.uint64((1 << int(PLACE_BITS)) - 1)).astype(np.int64)
    anchors = grams[places] * MIX  # smallest hashes start with zeros; this spreads them over the bitmaps
    whole = np.zeros(len(places), dtype=bool)  # strings within one text
    for begin, end in zip(starts[:-1].tolist(), starts[1:].tolist()):
        whole[begin:max(begin, end - length + 1)] = True
    change = np.ones(len(places), dtype=bool)
    change[1:] = (anchors[1:] != anchors[:-1]) | (whole[1:] != whole[:-1])
    change[starts[1:-1][starts[1:-1] < len(change)]] = True
    begins = np.flatnonzero(change)
    ends = np.append(begins[1:], len(places))
    moves = np.concatenate([[0], np.cumsum(np.diff(places) != 0)])
    keep = whole[begins]
    begins, ends = begins[keep], ends[keep]
    return (anchors[begins], begins, ends + length - 1, np.searchsorted(starts, begins, "right") - 1,
            moves[ends - 1] - moves[begins] + 1)


PLACES = "doc_id long, text_hash long, anchor long, digest binary, start long, length long, places long"
BODIES = "doc_id long, text_hash long, start long, anchor long, copies long, body binary"
SPANS = "doc_id long, text_hash long, begin long, end long"


def bitmap_of(anchors: DataFrame) -> np.ndarray:
    """A bitmap with the leading bits of every anchor set."""
    slot = F.expr(f"shiftrightunsigned(anchor, {64 - MAP_BITS})")
    marks = (anchors.groupBy(F.shiftright(slot, 6).alias("word"))
             .agg(F.bit_or(F.expr(f"shiftleft(1L, int(shiftrightunsigned(anchor, {64 - MAP_BITS}) & 63))")).alias("bits"))
             .toArrow())  # at most 2^21 rows of two numbers
    bitmap = np.zeros(1 << MAP_BITS - 6, dtype=np.int64)
    bitmap[marks["word"].to_numpy()] = marks["bits"].to_numpy()
    return bitmap.view(np.uint64)


def marked(bitmap: np.ndarray, names: np.ndarray) -> np.ndarray:
    """Which of `names` have their leading bits set in the bitmap."""
    slot = names >> np.uint64(64 - MAP_BITS)
    return bitmap[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1) == 1


def repeated_anchors(docs: DataFrame, length: int) -> DataFrame:
    """The anchors that have more than one place in the corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            for _, starts, data, _ in text_blocks(batch["text"], overlap=length - 1):
                anchors, *_, places = segments(data, starts, hasher, length)
                distinct, owner = np.unique(anchors, return_inverse=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(distinct.view(np.int64)), pa.array(np.bincount(owner, places, len(distinct)).astype(np.int64))],
                    names=["anchor", "places"])

    return (docs.select("text").mapInArrow(count, "anchor long, places long")
            .groupBy("anchor").agg(F.sum("places").alias("places")).where("places > 1").select("anchor"))


def segments_with(docs: DataFrame, anchors: DataFrame, length: int, map_bits: int = MAP_BITS) -> DataFrame:
    """Where the segments are whose anchors are among `anchors`.

    If these fill at most half of a bitmap, the bitmap goes to every task, and
    it lets through a few other segments. Otherwise all segments are joined
    with the anchors.
    """
    fits = 2 * anchors.count() <= 1 << map_bits
    shared = docs.sparkSession.sparkContext.broadcast(bitmap_of(anchors) if fits else None)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        bitmap = shared.value
        for batch in batches:
            for rows, starts, data, before in text_blocks(batch["text"], overlap=length - 1):
                found = segments(data, starts, hasher, length)
                if bitmap is not None:
                    known = marked(bitmap, found[0])
                    found = tuple(column[known] for column in found)
                anchors, begins, ends, texts, places = found
                content = data.tobytes()
                digests = [hashlib.blake2b(content[b:e], digest_size=16).digest()
                           for b, e in zip(begins.tolist(), ends.tolist())]
                row = pa.array(rows[texts])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(row), batch["text_hash"].take(row), pa.array(anchors.view(np.int64)),
                     pa.array(digests, pa.binary()), pa.array(begins - starts[texts] + np.where(texts == 0, before, 0)),
                     pa.array(ends - begins), pa.array(places)],
                    names=["doc_id", "text_hash", "anchor", "digest", "start", "length", "places"])

    found = docs.mapInArrow(extract, PLACES)
    # dealt out anew, the anchors are shuffled for the join, which can then split a hot one
    return found if fits else found.join(anchors.hint("rebalance"), "anchor", "left_semi")


def join_texts(texts: DataFrame, found: DataFrame, arrays: str, item_bytes: int, how: str) -> DataFrame:
    """`texts` with the array that `found` has for each `_id` and `_hash`; broadcast only if measured small."""
    return texts.join(broadcast_arrays_if_small(found, arrays, item_bytes, BROADCAST_BYTES),
                      F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), how)


def segment_bodies(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The bytes of the `wanted` segments (sender, length, anchor, copies), cut out of the texts that send them.

    Rows that repeat a document send once per task.
    """
    lists = wanted.groupBy(F.col("sender.doc_id").alias("_id"), F.col("sender.text_hash").alias("_hash")).agg(
        F.collect_list(F.struct("sender.start", "length", "anchor", "copies")).alias("wanted"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent = set()
        for batch in batches:
            for doc_id, text_hash, text, wanted in zip(*(batch[name] for name in ("doc_id", "text_hash", "text", "wanted"))):
                name = doc_id.as_py(), text_hash.as_py()
                if name in sent:
                    continue
                sent.add(name)
                content = text.as_buffer().to_pybytes()
                items = wanted.values
                starts, lengths = items.field("start"), items.field("length")
                bodies = [content[b:b + n] for b, n in zip(starts.to_pylist(), lengths.to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name[0]] * len(bodies), pa.int64()), pa.array([name[1]] * len(bodies), pa.int64()), starts,
                     items.field("anchor"), items.field("copies"), pa.array(bodies, pa.binary())],
                    names=["doc_id", "text_hash", "start", "anchor", "copies", "body"])

    return join_texts(texts, lists, "wanted", 56, "inner").select("doc_id", "text_hash", "text", "wanted").mapInArrow(cut, BODIES)


def recurring(joined: np.ndarray, length: int) -> np.ndarray:
    """Where strings of `length` start all of whose grams occur again; only these can be repeated."""
    hasher = Hasher(len(joined))
    sums = hasher.sums(joined)
    grams = (sums[GRAM:] - sums[:-GRAM]) * hasher.down[:len(joined) - GRAM + 1]
    _, owner, counts = np.unique(grams, return_inverse=True, return_counts=True)
    before = np.concatenate([[0], np.cumsum(counts[owner] > 1)])
    window = length - GRAM + 1
    found = np.zeros(len(joined), dtype=bool)
    found[:len(joined) - length + 1] = before[window:] - before[:-window] == window
    return found


def repeated_strings(bodies: list[bytes], length: int) -> list[np.ndarray]:
    """For each of `bodies`, where strings of `length` bytes start that start elsewhere among them too.

    The suffix array is built over the stretches whose grams recur. The rest of
    the bytes surround a common passage and differ from body to body.
    """
    joined = np.concatenate([np.append(np.frombuffer(b, np.uint8).astype(np.int16) + 1, 0) for b in bodies])
    edges = np.cumsum([0] + [len(b) + 1 for b in bodies])
    whole = np.zeros(len(joined), dtype=bool)
    for begin, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
        whole[begin:end - length] = True
    repeated = np.zeros(len(joined), dtype=bool)
    if whole.any():
        whole &= recurring(joined, length)
    stretches = covered(np.flatnonzero(whole), length)
    if stretches:
        places = np.concatenate([np.arange(begin, end + 1) for begin, end in stretches])
        text = joined[places]
        text[np.cumsum([end + 1 - begin for begin, end in stretches]) - 1] = 0  # ends each stretch
        order = places[suffix_array(text.tolist())]
        order = order[whole[order]]
        strings = np.lib.stride_tricks.sliding_window_view(joined, length)
        for at in range(0, len(order) - 1, 10_000):
            part = order[at:at + 10_001]
            same = (strings[part[:-1]] == strings[part[1:]]).all(axis=1)
            repeated[part[:-1][same]] = repeated[part[1:][same]] = True
    return [np.flatnonzero(repeated[b:e]) for b, e in zip(edges[:-1], edges[1:])]


def covered(starts: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Maximal runs of bytes covered by strings that begin at the sorted `starts`."""
    if not len(starts):
        return []
    first = np.flatnonzero(np.diff(starts, prepend=-length - 1) > length)
    last = np.append(first[1:], len(starts)) - 1
    return list(zip(starts[first].tolist(), (starts[last] + length).tolist()))


def repeated_spans(bodies: DataFrame, length: int) -> DataFrame:
    """The repeated spans of segments that occur once, found by comparing all segments of an anchor."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[int, int, int, int, int, bytes]] = []
        size = 0

        def found() -> pa.RecordBatch:
            spans = []
            if waiting:
                for (doc_id, text_hash, at, _, copies, _), starts in zip(
                        waiting, repeated_strings([row[-1] for row in waiting], length)):
                    if copies == 1:
                        spans += [(doc_id, text_hash, at + b, at + e) for b, e in covered(starts, length)]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in list(zip(*spans)) or [()] * 4],
                                              names=["doc_id", "text_hash", "begin", "end"])

        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if waiting and row[:4] == waiting[-1][:4]:  # sent by a repeated row
                    continue
                if waiting and row[3] != waiting[-1][3] and size > ARRAY_BYTES:  # an anchor's segments stay together
                    yield found()
                    waiting, size = [], 0
                waiting.append(row)
                size += len(row[-1])
        yield found()

    return (bodies.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "text_hash", "start")
            .mapInArrow(compare, SPANS))


def counted_spans(bodies: DataFrame, length: int) -> DataFrame:
    """As `repeated_spans`, for anchors with very many bytes: every string is counted by its hash.

    A segment that a repeated row sends again occurs more than once anyway.
    """

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text_hash, start, _, copies, body in zip(*(column.to_pylist() for column in batch.columns)):
                for at in range(0, len(body) - length + 1, 10_000):
                    places = range(at, min(at + 10_000, len(body) - length + 1))
                    names = [hashlib.blake2b(body[k:k + length], digest_size=16).digest() for k in places]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([value] * len(names), pa.int64()) for value in (doc_id, text_hash, copies)]
                        + [pa.array(range(start + at, start + at + len(names)), pa.int64()), pa.array(names, pa.binary())],
                        names=["doc_id", "text_hash", "copies", "begin", "string"])

    named = materialise(bodies.mapInArrow(
        strings, "doc_id long, text_hash long, copies long, begin long, string binary"))
    again = named.groupBy("string").agg(F.sum("copies").alias("n")).where("n > 1").select("string")
    found = named.where("copies = 1").join(
        broadcast_if_small(again.hint("rebalance"), BROADCAST_BYTES), "string", "left_semi")
    # strings that start less than their length apart cover one run
    return found.groupBy("doc_id", "text_hash", F.expr(f"begin div {length}").alias("near")).agg(
        F.min("begin").alias("begin"), (F.max("begin") + length).alias("end")).drop("near")


def removed_runs(spans: DataFrame) -> DataFrame:
    """The maximal runs of bytes that the spans of each document cover, in order.

    The spans of neighbouring segments overlap, so the runs are far fewer.
    """

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            merged = []
            for spans in batch["spans"].to_pylist():
                runs: list[dict[str, int]] = []
                for span in spans:
                    if runs and span["begin"] <= runs[-1]["end"]:
                        runs[-1]["end"] = max(runs[-1]["end"], span["end"])
                    else:
                        runs.append(span)
                merged.append(runs)
            yield pa.RecordBatch.from_arrays(
                [batch["_id"], batch["_hash"], pa.array(merged, batch.schema.field("spans").type)],
                names=["_id", "_hash", "spans"])

    return (spans.groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
            .agg(F.array_sort(F.collect_set(F.struct("begin", "end"))).alias("spans"))
            .mapInArrow(merge, "_id long, _hash long, spans array<struct<begin: long, end: long>>"))


def remove_repeats(docs: DataFrame, length: int = LENGTH, most_bytes: int = MOST_BYTES,
                   map_bits: int = MAP_BITS) -> DataFrame:
    """Every row's text without the bytes that strings repeated anywhere in `docs` cover.

    Returns `doc_id`, `text_hash`, `n_bytes`, `spans` (the maximal runs
    removed, as begin and end) and `kept` (the bytes that stay). All is judged
    on the texts as given. Null texts are empty; repeated rows repeat their
    whole texts, if these have `length` bytes at all.
    """
    if length < GRAM:
        raise ValueError(f"strings need at least {GRAM} bytes")
    texts = docs.select(F.col("doc_id").cast("long"), text_hash(F.col("text")).alias("text_hash"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    found = materialise(segments_with(texts, materialise(repeated_anchors(texts, length)), length, map_bits))
    distinct = materialise(found.groupBy("anchor", "digest").agg(
        F.count("*").alias("copies"), F.max("length").alias("length"), F.max("places").alias("places"),
        F.min(F.struct("doc_id", "text_hash", "start")).alias("sender")))
    # anchors whose segments differ, or lie so that a string may recur within one
    mixed = distinct.groupBy("anchor").agg(
        F.count("*").alias("n"), F.max(F.when(F.col("copies") == 1, F.col("places"))).alias("places"),
        F.sum("length").alias("bytes")).where("n > 1 or places > 1").select("anchor", "bytes")
    wanted = materialise(distinct.join(mixed.hint("rebalance"), "anchor").select(
        "anchor", "copies", "length", "sender", "bytes"))
    few = F.col("bytes") <= most_bytes
    spans = repeated_spans(segment_bodies(texts, wanted.where(few)), length)
    if not wanted.where(~few).isEmpty():
        spans = spans.unionByName(counted_spans(segment_bodies(texts, wanted.where(~few)), length))
    copied = distinct.where("copies > 1").select("anchor", "digest").hint("rebalance")
    spans = spans.unionByName(found.join(copied, ["anchor", "digest"], "left_semi").select(
        "doc_id", "text_hash", F.col("start").alias("begin"), (F.col("start") + F.col("length")).alias("end")))
    matched = join_texts(texts, removed_runs(spans), "spans", 32, "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, runs in zip(batch["text"], batch["spans"].to_pylist()):
                content = text.as_buffer().to_pybytes()
                at, parts = 0, []
                for run in runs or []:
                    parts.append(content[at:run["begin"]])
                    at = run["end"]
                sizes.append(len(content))
                removed.append(runs or [])
                kept.append(b"".join([*parts, content[at:]]))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_hash"], pa.array(sizes, pa.int64()),
                 pa.array(removed, batch.schema.field("spans").type), pa.array(kept, pa.binary())],
                names=["doc_id", "text_hash", "n_bytes", "spans", "kept"])

    return matched.select("doc_id", "text_hash", "text", "spans").mapInArrow(
        cut, "doc_id long, text_hash long, n_bytes long, spans array<struct<begin: long, end: long>>, kept binary")


def deduplicate_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once passages of 200 bytes and more that occur elsewhere are gone."""
    return remove_repeats(read_documents(spark, tables_dir)).select(
        "doc_id", "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
