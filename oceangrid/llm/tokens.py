"""Token ids of whole texts, from a tokenizer's definition file."""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

LONGEST_WORD = 64
TAIL = ".,;:!?"


class WordIds:
    """Ids of single words, remembered.

    Made for tokenizers that compose characters (NFC), lower-case, keep runs of
    letters and runs of punctuation apart, and write UTF-8 bytes as characters.
    A word of letters then passes those steps as one piece, so its ids come
    from the tokenizer's model alone, which is several times faster; a word
    with anything else in it goes through the whole tokenizer.
    """

    def __init__(self, definition: str, most_words: int = 250_000):
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.most_words = most_words
        self.known: dict[str, bytes] = {}
        self.special = [t.content.lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.written = _ByteCharacters()

    def ids(self, words: list[str]) -> list[bytes]:
        """The ids of each word as little-endian 32-bit numbers."""
        if len(self.known) > self.most_words:
            self.known.clear()
        known = self.known
        return [known[w] if w in known else self._learn(w) for w in words]

    def _learn(self, word: str) -> bytes:
        letters = word.rstrip(TAIL)
        lower = letters.lower()
        if (letters and lower.isalpha() and "\u03a3" not in letters  # its lower case depends on its place
                and (lower.isascii() or is_normalized("NFC", letters))):
            ids = array("I", [t.id for t in self.model.tokenize(lower.translate(self.written))]).tobytes()
            if len(letters) < len(word):
                ids += self.ids([word[len(letters):]])[0]
        else:
            ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        if len(word) <= LONGEST_WORD:
            self.known[word] = ids
        return ids


class _ByteCharacters(dict):
    """Translates characters to how byte-level tokenizers write their UTF-8 bytes."""

    def __missing__(self, code: int) -> str:
        [(written, _)] = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(code))
        self[code] = written
        return written


@cache
def word_ids(definition: str) -> WordIds:
    """One table of words for each tokenizer and Python worker, kept between tasks."""
    return WordIds(definition)


def slices(batch: pa.RecordBatch, column: str, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose texts hold at most `most_bytes`; a longer text is a run of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < len(ends):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + most_bytes, "right")))
        yield batch.slice(first, last - first)
        first = last


def encode(texts: pa.Array, definition: str) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in one array, and where each text starts in it (with the end last).

    Every distinct word is looked up once (see `WordIds`). Null texts are empty.
    """
    texts = pc.fill_null(texts, "")
    lower = pc.ascii_lower(texts)  # fewer distinct words; but special tokens count only as they are written
    for token in word_ids(definition).special:
        special = pc.match_substring(lower, token)
        if pc.any(special).as_py():
            lower = pc.if_else(special, texts, lower)
    words = pc.ascii_split_whitespace(lower)
    starts = words.offsets.to_numpy() - words.offsets[0].as_py()
    coded = words.flatten().dictionary_encode()
    found = word_ids(definition).ids(coded.dictionary.to_pylist())
    lengths = np.fromiter(map(len, found), dtype=np.int64, count=len(found)) // 4
    table = pa.LargeListArray.from_arrays(np.concatenate([[0], np.cumsum(lengths)]),
                                          pa.array(np.frombuffer(b"".join(found), dtype="<u4")))
    ids = table.take(coded.indices).flatten().to_numpy()
    before = np.concatenate([[0], np.cumsum(lengths[coded.indices.to_numpy()])])
    return ids, before[starts]
