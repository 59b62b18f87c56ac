"""Removing passages of whole words that an earlier document already has.

A word goes if any run of `WINDOW` words that covers it also starts in a
document with a smaller id. Runs are compared where equals must meet:

1. Every run has a minimiser: the smallest hash among its `GRAM`-word grams.
   Consecutive runs mostly share it, so they travel as one packed string (a
   super-k-mer) to the bucket that the minimiser names.
2. In the bucket, the strings are unpacked and their runs sorted, which puts
   equal ones side by side with the smallest document first.
3. The words found go back to their documents, which are cut.

Grams of common passages would make huge buckets: each surrounding of the
passage is a different string. All grams are therefore counted in a table of
hashed counters first, and the common ones are chosen as minimisers only where
a run has no other. A task sends equal strings once, so copies do not fill
buckets either. Strings in buckets of a single document are not sent at all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oceangrid.llm.features import MIX, PRIME
from oceangrid.llm.tables import broadcast_arrays_if_small, materialise, read_documents, text_hash
from oceangrid.llm.tokens import slices
from oceangrid.operators.joins import broadcast_if_small

WINDOW = 50
GRAM = 8
SLICE_BYTES = 1 << 18
PIECE_WORDS = 1 << 18  # a longer text is read in pieces that share all but one word of a run
COMMON = 8  # a gram is common if its counter holds so many times the mean
PLACE_BITS = np.uint64(20)
SPACES = bytes(32 if b in b"\t\n\x0b\x0c\r" else b for b in range(256))
POWERS = np.cumprod(np.full(1 << 12, PRIME, dtype=np.uint64))
NO_ID = (1 << 63) - 1  # rows without an id come after all others
SENT_STRINGS = 100_000  # strings a task remembers having sent
BROADCAST_BYTES = 64 << 20


def packed_words(text: bytes) -> bytes:
    """The words of the text, each followed by one space."""
    text = text.translate(SPACES).strip(b" ")
    while b"  " in text:
        text = text.replace(b"  ", b" ")
    return text + b" " if text else b""


def word_edges(packed: bytes) -> np.ndarray:
    """Where each word of `packed` begins, and the end last."""
    return np.concatenate([[0], np.flatnonzero(np.frombuffer(packed, np.uint8) == 32) + 1])


def gram_hashes(packed: bytes, edges: np.ndarray, gram: int) -> np.ndarray:
    """A hash for each run of `gram` words."""
    if len(edges) <= gram:
        return np.empty(0, np.uint64)
    data = np.frombuffer(packed, np.uint8)[edges[0]:edges[-1]]
    begins = edges[:-1] - edges[0]
    place = np.arange(len(data)) - np.repeat(begins, np.diff(edges))
    words = np.add.reduceat((data + np.uint64(1)) * POWERS[place % len(POWERS)], begins) * MIX
    words ^= words >> np.uint64(29)
    count = len(words) - gram + 1
    sums = np.zeros(count, dtype=np.uint64)
    for k in range(gram):
        sums = sums * np.uint64(PRIME) + words[k:k + count]
    sums *= MIX
    return (sums ^ sums >> np.uint64(32)) * MIX


def texts_of(batch: pa.RecordBatch,
             window: int) -> Iterator[tuple[np.ndarray, bytes, np.ndarray, np.ndarray, np.ndarray]]:
    """The words of all texts in pieces of bounded size.

    Gives the row of each text in the piece, the packed words, the edges of all
    words, the first word of each text among them (and the end last), and how
    many words of each text came before.
    """
    first_row = 0
    for part in slices(batch, "text", SLICE_BYTES):
        packed = [packed_words(t.as_buffer().to_pybytes()) for t in part["text"]]
        rows = np.arange(first_row, first_row + len(packed))
        first_row += len(packed)
        joined = b"".join(packed)
        edges = word_edges(joined)
        firsts = np.searchsorted(edges, np.cumsum([0] + [len(p) for p in packed]))
        if len(edges) <= PIECE_WORDS or len(rows) > 1:
            yield rows, joined, edges, firsts, np.zeros(len(rows), dtype=np.int64)
            continue
        for at in range(0, len(edges) - window, PIECE_WORDS):
            piece = edges[at:at + PIECE_WORDS + window]
            yield rows, joined, piece, np.array([0, len(piece) - 1]), np.array([at])


def super_kmers(packed: bytes, edges: np.ndarray, firsts: np.ndarray, common: np.ndarray, slots: int,
                window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Minimiser, first word, end and text of every string of consecutive runs that share a minimiser."""
    gram = min(GRAM, window)
    grams = gram_hashes(packed, edges, gram)
    width = window - gram + 1
    if len(grams) < width:
        return (np.empty(0, np.uint64),) + (np.empty(0, np.int64),) * 3
    last = np.isin(slot_of(grams, slots), common).astype(np.uint64) << np.uint64(63)
    # order and place in one number, so that a minimum also says where it is
    least = (last | grams >> np.uint64(1)) >> PLACE_BITS << PLACE_BITS | np.arange(len(grams), dtype=np.uint64)
    reach = 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < width:
        least = np.minimum(least[:len(least) - (width - reach)], least[width - reach:])
    names = grams[(least & np.uint64((1 << int(PLACE_BITS)) - 1)).astype(np.int64)]
    owner = np.searchsorted(firsts, np.arange(len(names)), "right") - 1
    whole = np.arange(len(names)) + window <= firsts[owner + 1]
    change = np.ones(len(names), dtype=bool)
    change[1:] = (names[1:] != names[:-1]) | (owner[1:] != owner[:-1]) | (whole[1:] != whole[:-1])
    begins = np.flatnonzero(change)
    ends = np.append(begins[1:], len(names)) + window - 1
    keep = whole[begins]
    return names[begins][keep], begins[keep], ends[keep], owner[begins][keep]


def slot_of(grams: np.ndarray, slots: int) -> np.ndarray:
    return (grams & np.uint64(slots - 1)).astype(np.int64)


def common_slots(texts: DataFrame, slots: int, window: int) -> np.ndarray:
    """Counters of grams that are far more frequent than the mean; at most one in `COMMON` can be."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [slot_of(gram_hashes(packed, edges, min(GRAM, window)), slots)
                     for _, packed, edges, *_ in texts_of(batch, window)]
            found, n = np.unique(np.concatenate([np.empty(0, np.int64), *parts]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], names=["slot", "n"])

    counts = materialise(texts.select("text").mapInArrow(count, "slot long, n long")
                         .groupBy("slot").agg(F.sum("n").alias("n")))
    total = counts.agg(F.sum("n")).first()[0] or 0
    return counts.where(F.col("n") > COMMON * total / slots + COMMON).select("slot").toArrow()["slot"].to_numpy()


def _digests(packed: bytes, edges: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """Every string, and 64 bits that tell it from others with its minimiser."""
    strings = [packed[b:e] for b, e in zip(edges[begins].tolist(), edges[ends].tolist())]
    return strings, np.frombuffer(b"".join(hashlib.blake2b(s, digest_size=8).digest() for s in strings), np.int64)


def _string_rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 5
    return pa.RecordBatch.from_arrays(
        [pa.array(c, pa.binary() if k == 2 else pa.int64()) for k, c in enumerate(columns)],
        names=["minimiser", "digest", "string", "least", "most"])


def _super_kmer_rows(texts: DataFrame, common: np.ndarray, slots: int, window: int,
                     remembered: int) -> tuple[DataFrame, ...]:
    """Minimisers with their documents; the strings to send; and where each string lies."""
    shared = texts.sparkSession.sparkContext.broadcast(common)  # at most slots / COMMON numbers

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            ids = batch["doc_id"].fill_null(NO_ID).to_numpy()
            for rows, packed, edges, firsts, before in texts_of(batch, window):
                names, begins, ends, owner = super_kmers(packed, edges, firsts, shared.value, slots, window)
                start = begins - firsts[owner] + before[owner]
                yield batch, ids, rows[owner], packed, edges, names.view(np.int64), begins, ends, start

    def buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, ids, row, _, _, names, *_ in pieces(batches):
            order = np.lexsort((ids[row], names))
            first = np.flatnonzero(np.diff(names[order], prepend=~names[order[:1]]))
            last = np.append(first[1:], len(order))[:len(first)] - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(names[order[first]]), pa.array(ids[row[order[first]]]), pa.array(ids[row[order[last]]])],
                names=["minimiser", "least", "most"])

    def strings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[tuple[int, int]] = set()
        again: dict[tuple[int, int], tuple[int, int]] = {}  # documents that repeat a string sent before

        def repeats() -> pa.RecordBatch:
            rows = [(*key, None, *ends) for key, ends in again.items()]
            sent.clear()
            again.clear()
            return _string_rows(rows)

        for _, ids, row, packed, edges, names, begins, ends, _ in pieces(batches):
            found, digests = _digests(packed, edges, begins, ends)
            new = []
            for key, string, doc_id in zip(zip(names.tolist(), digests.tolist()), found, ids[row].tolist()):
                if key in sent:
                    least, most = again.get(key, (doc_id, doc_id))
                    again[key] = min(least, doc_id), max(most, doc_id)
                else:
                    sent.add(key)
                    new.append((*key, string, doc_id, doc_id))
            yield _string_rows(new)
            if len(sent) > remembered:
                yield repeats()
        yield repeats()

    def places(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, row, packed, edges, names, begins, ends, start in pieces(batches):
            taken = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(taken), batch["text_hash"].take(taken), pa.array(names),
                 pa.array(_digests(packed, edges, begins, ends)[1]), pa.array(start), pa.array(start + ends - begins)],
                names=["doc_id", "text_hash", "minimiser", "digest", "start", "stop"])

    return (texts.mapInArrow(buckets, "minimiser long, least long, most long"),
            texts.mapInArrow(strings, "minimiser long, digest long, string binary, least long, most long"),
            texts.mapInArrow(places, "doc_id long, text_hash long, minimiser long, digest long, start long, stop long"))


def covered(starts: list[int], window: int) -> list[tuple[int, int]]:
    """Maximal stretches of words covered by runs that begin at the sorted `starts`."""
    found: list[tuple[int, int]] = []
    for at in starts:
        if found and at <= found[-1][1]:
            found[-1] = (found[-1][0], at + window)
        else:
            found.append((at, at + window))
    return found


def repeated_runs(bucket: list[tuple[int, bytes, int]], window: int) -> Iterator[tuple[int, int, int]]:
    """Digest, first word and end of the stretches whose runs an earlier document has.

    `bucket` has the digest, string and first document of every distinct
    string of a minimiser.
    """
    runs = []
    for _, string, doc_id in bucket:
        edges = word_edges(string).tolist()
        runs.append([(string[b:e], doc_id) for b, e in zip(edges, edges[window:])])
    first = dict(reversed(sorted({run for string in runs for run in string})))  # the smallest id is kept
    for (digest, _, doc_id), string in zip(bucket, runs):
        for begin, end in covered([k for k, (run, _) in enumerate(string) if first[run] < doc_id], window):
            yield digest, begin, end


def compare_buckets(strings: DataFrame, window: int) -> DataFrame:
    """`minimiser`, `digest`, `holder` and the stretch from `begin` to `end` that goes from the holder's string.

    A string that later documents repeat has one row more without a stretch:
    all of it goes there.
    """

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        found: list[tuple] = []
        for name, of_name in groupby(rows, itemgetter(0)):
            bucket = []
            for digest, same in groupby(of_name, itemgetter(1)):
                string, first, last = None, NO_ID, -NO_ID
                for _, _, sent, least, most in same:
                    string, first, last = string or sent, min(first, least), max(last, most)
                bucket.append((digest, string, first))
                if first < last:
                    found.append((name, digest, first, None, None))
            if len({doc_id for *_, doc_id in bucket}) > 1:
                found += [(name, digest, None, b, e) for digest, b, e in repeated_runs(bucket, window)]
            if len(found) > 10_000:
                yield _stretches(found)
                found = []
        yield _stretches(found)

    return (strings.repartition("minimiser").sortWithinPartitions("minimiser", "digest")
            .mapInArrow(compare, "minimiser long, digest long, holder long, begin long, end long"))


def _stretches(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in list(zip(*rows)) or [()] * 5],
                                      names=["minimiser", "digest", "holder", "begin", "end"])


def remove_passages(docs: DataFrame, window: int = WINDOW, remembered: int = SENT_STRINGS) -> DataFrame:
    """Every row's words without the runs of `window` words that start in a row with a smaller `doc_id` too.

    Returns `doc_id`, `n_words`, `spans` (the maximal stretches removed, as
    first word and end) and `kept` (the words that stay, joined by one space).
    All is judged on the texts as given. Words are separated by ASCII white
    space; null texts have none. Rows of one `doc_id` do not count as earlier
    than each other, and rows without an id come after all that have one. A
    task remembers about `remembered` strings, so as not to send them again.
    """
    texts = docs.select(F.col("doc_id").cast("long"), text_hash(F.col("text")).alias("text_hash"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"))
    slots = 1 << min(28, max(18, docs.count().bit_length()))  # in proportion to the rows, so buckets stay alike
    names, strings, places = _super_kmer_rows(texts, common_slots(texts, slots, window), slots, window, remembered)
    shared = names.groupBy("minimiser").agg(F.min("least").alias("least"), F.max("most").alias("most")).where(
        "least < most").select("minimiser")
    shared = broadcast_if_small(shared, BROADCAST_BYTES)
    gone = broadcast_if_small(compare_buckets(strings.join(shared, "minimiser", "left_semi"), window), BROADCAST_BYTES)
    doc_id = F.coalesce("doc_id", F.lit(NO_ID))
    whole = F.col("begin").isNull()
    spans = (places.join(gone, ["minimiser", "digest"])
             .where(~whole | (doc_id > F.col("holder")))
             .select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.struct(
                 (F.col("start") + F.coalesce("begin", F.lit(0))).alias("begin"),
                 F.when(whole, F.col("stop")).otherwise(F.col("start") + F.col("end")).alias("end")).alias("span"))
             .groupBy("_id", "_hash").agg(F.array_sort(F.collect_set("span")).alias("spans")))
    matched = texts.join(broadcast_arrays_if_small(spans, "spans", 16, BROADCAST_BYTES), F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, spans in zip(batch["text"], batch["spans"].to_pylist()):
                packed = packed_words(text.as_buffer().to_pybytes())
                edges = word_edges(packed)
                runs: list[tuple[int, int]] = []
                for span in spans or []:
                    if runs and span["begin"] <= runs[-1][1]:
                        runs[-1] = (runs[-1][0], max(runs[-1][1], span["end"]))
                    else:
                        runs.append((span["begin"], span["end"]))
                stays = zip([0, *(e for _, e in runs)], [*(b for b, _ in runs), len(edges) - 1])
                counts.append(len(edges) - 1)
                removed.append([{"begin": b, "end": e} for b, e in runs])
                kept.append(b"".join(packed[edges[b]:edges[e]] for b, e in stays)[:-1].decode())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(removed, batch.schema.field("spans").type),
                 pa.array(kept, pa.string())], names=["doc_id", "n_words", "spans", "kept"])

    return matched.select("doc_id", "text", "spans").mapInArrow(
        cut, "doc_id long, n_words long, spans array<struct<begin: long, end: long>>, kept string")


def deduplicate_word_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier document has."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["begin"])
    return remove_passages(read_documents(spark, tables_dir)).select(
        "doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
