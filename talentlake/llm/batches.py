"""Arrow helpers for operators that run over batches of texts."""

from __future__ import annotations

import ctypes
import itertools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 8 * 1024 * 1024
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"  # which lower-casing and Unicode normalisation turn into single letters
# A run of ASCII symbols after a letter or digit is a token run of its own. Parting
# it leaves the ids as they are, and far fewer distinct words to encode.
TRAILING_SYMBOLS = rf"([{LETTERS}0-9])([#*$%&|.,!?]+)(\s|$)"
MOST_KNOWN_WORDS = 500_000


def arrow_schema(ddl: str) -> pa.Schema:
    """The Arrow schema of columns given as in SQL."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def give_back_memory() -> None:
    """Return freed memory to the system, which allocators else keep.

    Spark reuses its Python workers, and idle ones would hold what their last task needed.
    """
    pa.default_memory_pool().release_unused()
    library = ctypes.CDLL(None)
    if hasattr(library, "malloc_trim"):  # only some systems have it
        library.malloc_trim(0)


def text_slices(batches: Iterator[pa.RecordBatch], column: str,
                slice_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of the batches whose texts have `slice_bytes` at most, or one longer text."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + slice_bytes, "right")))
            yield batch.slice(start, stop - start)
            give_back_memory()
            start = stop


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words of all texts, and the words of all texts as positions among these with the end of each text.

    White space at either end of a text gives an empty word; null gives one as well.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    coded = lists.flatten().dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(), np.cumsum(pc.list_value_length(lists).to_numpy(), dtype=np.int64)


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of several ranges, one range after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)


def documents(values: np.ndarray, ends: np.ndarray) -> Iterator[np.ndarray]:
    """The part of `values` that belongs to each text."""
    for start, end in itertools.pairwise([0, *ends.tolist()]):
        yield values[start:end]


class WordTokenizer:
    """Token ids by a tokenizer whose model marks the ends of words and ignores white space.

    Texts are split at white space, and each distinct word is encoded once. Words of
    Latin letters alone, the bulk of most texts, are encoded in lower case and in one go:
    as each is one word to the tokenizer too, the marks tell where its ids end.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # the task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        suffix, vocabulary = self.tokenizer.model.end_of_word_suffix, self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self._forget()

    def _forget(self) -> None:
        self.known = pa.array([], pa.string())
        self.lengths = self.starts = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    @classmethod
    def shared(cls, path: str) -> WordTokenizer:
        """The worker's own tokenizer; its next tasks find it with the words it has learned."""
        if getattr(cls, "shared_path", None) != path:
            cls.shared_tokenizer, cls.shared_path = cls(path), path
        return cls.shared_tokenizer

    def _encode_letters(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, and for each word where its ids start and how many they are."""
        folded = pc.utf8_lower(words).dictionary_encode()
        count = len(folded.dictionary)
        lines = pa.ListArray.from_arrays(pa.array([*range(0, count, 100), count], pa.int32()), folded.dictionary)
        coded = self.tokenizer.encode_batch_fast(pc.binary_join(lines, " ").to_pylist(), add_special_tokens=False)
        ids = np.fromiter(itertools.chain.from_iterable(c.ids for c in coded), np.uint32)
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        place = folded.indices.to_numpy()
        return ids, np.concatenate([[0], ends])[place], np.diff(ends, prepend=0)[place]

    def _encode_any(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        listed = words.to_numpy(zero_copy_only=False).tolist()
        coded = self.tokenizer.encode(listed, is_pretokenized=True, add_special_tokens=False)
        lengths = np.bincount(np.array(coded.word_ids, np.int64), minlength=len(words))
        return np.array(coded.ids, np.uint32), np.cumsum(lengths) - lengths, lengths

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Positions of these distinct words among the known ones."""
        if len(self.known) > MOST_KNOWN_WORDS:
            self._forget()
        place = pc.fill_null(pc.index_in(words, value_set=self.known), -1).to_numpy().astype(np.int64)
        new = np.flatnonzero(place < 0)
        plain = pc.match_substring_regex(words.take(pa.array(new)), f"^[{LETTERS}]+$").to_numpy(zero_copy_only=False)
        for rows, encode in ((new[plain], self._encode_letters), (new[~plain], self._encode_any)):
            if len(rows):
                place[rows] = len(self.known) + np.arange(len(rows))
                added = words.take(pa.array(rows))
                ids, starts, lengths = encode(added)
                self.known = pa.concat_arrays([self.known, added])
                self.starts = np.concatenate([self.starts, len(self.ids) + starts])
                self.lengths = np.concatenate([self.lengths, lengths])
                self.ids = np.concatenate([self.ids, ids])
        return place

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by `end_id`, and where each text's ids end."""
        texts = pc.replace_substring_regex(pc.fill_null(texts, ""), TRAILING_SYMBOLS, r"\1 \2\3")
        distinct, places, word_ends = split_words(texts)
        word = self._learn(distinct)[places]
        lengths = self.lengths[word]
        ends = np.concatenate([[0], np.cumsum(lengths)])[word_ends]
        ids = self.ids[spread(self.starts[word], lengths)]
        return np.insert(ids, ends, end_id), ends + np.arange(1, len(ends) + 1)
