"""Encoding and decoding with byte-level BPE vocabularies given as ranks.

A byte-level vocabulary holds sequences of bytes. The tokenizers library works on
characters, so every byte stands for one printable character, the vocabulary is
translated once, and the merges that made each token are found from the ranks. The
distinct words of each batch then run through the library. Decoding looks up each id's bytes. As a token may
end within a character, bytes are joined before they are read as text.
"""

from __future__ import annotations

import base64
import functools
import itertools
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlake.llm.batches import MOST_KNOWN_WORDS, arrow_schema, documents, spread, text_slices

# What the vocabulary's tokens were trained within; merges never cross the ends of a match.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A word, between spaces, that isn't bounded by characters other than white space.
LOOSE_WORD = r"^$|^[\p{Z}\x09-\x0D\x{85}]|[\p{Z}\x09-\x0D\x{85}]$"
JOINED_WORDS = 1000
SLICE_BYTES = 4 * 1024 * 1024


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if it can be printed, else one from 256 on."""
    printable = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file with a line for each token: its bytes in base 64, and its id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def token_bytes(path: str) -> list[bytes]:
    """Each id's bytes; unused ids have none."""
    ranks = read_ranks(path)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        tokens[i] = token
    return tokens


def decode(ids: Iterable[int], tokens: list[bytes]) -> bytes:
    """The bytes that ids stand for, given those of each; a whole text's are valid UTF-8."""
    return b"".join(map(tokens.__getitem__, ids))


def merged_parts(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes]:
    """The two tokens whose merge gives this one: what merging leaves before the last step."""
    parts = [token[i:i + 1] for i in range(len(token))]
    while len(parts) > 2:
        best = min(range(len(parts) - 1), key=lambda i: ranks.get(parts[i] + parts[i + 1], len(ranks)))
        parts[best:best + 2] = [parts[best] + parts[best + 1]]
    return parts[0], parts[1]


class ByteTokenizer:
    """Encodes texts to ids, and remembers the ids of words."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # the task has one core
        from tokenizers import Regex, Tokenizer, models, pre_tokenizers

        ranks = read_ranks(path)
        characters = byte_characters()
        written = {token: "".join(characters[b] for b in token) for token in ranks}
        merges = [tuple(written[part] for part in merged_parts(token, ranks))
                  for token in sorted(ranks, key=ranks.get) if len(token) > 1]
        self.tokenizer = Tokenizer(models.BPE({written[t]: i for t, i in ranks.items()}, merges, ignore_merges=True))
        self.tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.lengths = np.array([len(t) for t in token_bytes(path)], np.int64)
        self._forget()

    def _forget(self) -> None:
        self.known = pa.array([], pa.string())
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    @classmethod
    def shared(cls, path: str) -> ByteTokenizer:
        """The worker's own tokenizer, for all its tasks."""
        if getattr(cls, "shared_path", None) != path:
            cls.shared_tokenizer, cls.shared_path = cls(path), path
        return cls.shared_tokenizer

    def _encode_texts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        coded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.fromiter(itertools.chain.from_iterable(c.ids for c in coded), np.uint32)
        return ids, np.cumsum([len(c) for c in coded], dtype=np.int64)

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Positions among the known words of these, which are distinct and follow a space.

        Many new ones go through the library as one text. As a match begins with each
        space, the bytes of the tokens tell where a word's ids end.
        """
        if len(self.known) > MOST_KNOWN_WORDS:
            self._forget()
        place = pc.fill_null(pc.index_in(words, value_set=self.known), -1).to_numpy().astype(np.int64)
        new = np.flatnonzero(place < 0)
        place[new] = len(self.known) + np.arange(len(new))
        added = words.take(pa.array(new))
        joined = (" " + " ".join(added.slice(start, JOINED_WORDS).to_pylist()) for start in range(0, len(added), JOINED_WORDS))
        ids = np.concatenate([self.ids[:0], *(self._encode_texts([text])[0] for text in joined)])
        word_ends = np.cumsum(pc.binary_length(added).to_numpy().astype(np.int64) + 1)
        ends = np.searchsorted(np.cumsum(self.lengths[ids]), word_ends) + 1
        self.known = pa.concat_arrays([self.known, added])
        self.ends = np.concatenate([self.ends, len(self.ids) + ends])
        self.ids = np.concatenate([self.ids, ids])
        return place

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and where each text's ids end.

        A space between two characters that aren't white space always begins a match, so
        texts are split there and each distinct word is encoded once. Texts with other
        white space next to a space are encoded whole.
        """
        texts = pc.fill_null(texts, "")
        lists = pc.split_pattern(texts, " ")
        coded = lists.flatten().dictionary_encode()
        word, sizes = coded.indices.to_numpy().astype(np.int64), pc.list_value_length(lists).to_numpy().astype(np.int64)
        firsts = np.cumsum(sizes) - sizes
        loose = pc.match_substring_regex(coded.dictionary, LOOSE_WORD).to_numpy(zero_copy_only=False)
        whole = np.logical_or.reduceat(loose[word], firsts) if len(word) else np.zeros(0, bool)

        # First all words after a space, then what begins a text: its first word, or the whole text.
        used = np.ones(len(word), bool)
        used[firsts] = False
        used &= ~np.repeat(whole, sizes)
        known = np.unique(word[used])
        place = np.zeros(len(coded.dictionary), np.int64)
        place[known] = self._learn(coded.dictionary.take(pa.array(known)))
        begins = pc.if_else(pa.array(whole), texts, coded.dictionary.take(pa.array(word[firsts])))
        begin_ids, begin_ends = self._encode_texts(begins.to_pylist())

        ids = np.concatenate([self.ids, begin_ids])
        ends = np.concatenate([self.ends, len(self.ids) + begin_ends])
        places = place[word]
        places[firsts] = len(self.known) + np.arange(len(firsts))
        used[firsts] = True
        starts = np.concatenate([[0], ends[:-1]])
        lengths = np.where(used, (ends - starts)[places], 0)
        return ids[spread(starts[places], lengths)], np.cumsum(lengths)[firsts + sizes - 1]


def _encode(batches: Iterator[pa.RecordBatch], path: str, offsets: bool, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text", SLICE_BYTES):
        tokenizer = ByteTokenizer.shared(path)
        ids, ends = tokenizer.encode(batch["text"])
        own = list(documents(ids, ends))
        columns = [batch["id"].cast(schema[0].type), pa.array([len(x) for x in own], pa.int64()),
                   pa.array([x.astype("<u4").tobytes() for x in own], pa.binary())]
        if offsets:
            columns.append(pa.array([np.cumsum(tokenizer.lengths[x]).astype("<u8").tobytes() for x in own], pa.binary()))
        yield pa.RecordBatch.from_arrays(columns, schema=schema)


def encode_documents(docs: DataFrame, ranks_path: str, offsets: bool = False, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """One row per document: id, `n_tokens` and `ids`, unsigned 32-bit little-endian numbers.

    With `offsets`, also `ends`, numbers of 64 bits that say where each token ends among
    the text's UTF-8 bytes. Null counts as the empty text, which has no
    tokens. Rows that share an id stay apart, and an empty table gives an empty table.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    out = f"id {source.schema['id'].dataType.simpleString()}, n_tokens long, ids binary" + ", ends binary" * offsets
    run = functools.partial(_encode, path=ranks_path, offsets=offsets, schema=arrow_schema(out))
    return source.mapInArrow(run, out).withColumnRenamed("id", id_col)


def _decode(batches: Iterator[pa.RecordBatch], path: str, ids_at: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    tokens = token_bytes(path)
    for batch in batches:
        decoded = [None if ids is None else decode(np.frombuffer(ids, "<u4").tolist(), tokens)
                   for ids in batch.column(ids_at).to_pylist()]
        columns = [*(c.cast(f.type) for c, f in zip(batch.columns, schema)), pa.array(decoded, schema[-1].type)]
        yield pa.RecordBatch.from_arrays(columns, schema=schema)


def decode_documents(encoded: DataFrame, ranks_path: str, ids_col: str = "ids", into: str = "decoded") -> DataFrame:
    """Add the bytes that a column of ids stands for; null for null.

    They are bytes rather than text, as ids that were cut out of a document may begin or
    end within a character; `decode(decoded, 'UTF-8')` reads those of whole texts.
    """
    fields = [*encoded.drop(into).schema.fields]
    out = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields) + f", `{into}` binary"
    run = functools.partial(_decode, path=ranks_path, ids_at=[f.name for f in fields].index(ids_col), schema=arrow_schema(out))
    return encoded.drop(into).mapInArrow(run, out)
