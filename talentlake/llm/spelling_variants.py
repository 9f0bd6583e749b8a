"""Spelling variants: words one edit apart, and the common form that each rare one stands for.

Two words are near if one inserted, deleted or replaced character makes them equal. Then
their counts of letters differ little: the squared distance is one for an inserted or
deleted letter, and at most two for a replaced one. The squared distances of all words of
two neighbouring lengths come from one matrix product of their letter counts (a Gram
matrix); the few pairs that are close enough are verified letter by letter.

One edit leaves at least half of the shorter word as it was, at its beginning or at its
end. So only words that share such a half are multiplied: each word lies in one block for
each half and each length that it may be compared with. Blocks are dealt over all tasks,
and a very large block is compared in tiles, each in a task of its own.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentlake.llm.batches import arrow_schema
from talentlake.llm.text import fold_ascii

MOST_TILED = 16384  # words of a block that one task compares; larger ones are compared in tiles
USUAL_LENGTH = 40  # letters of words that are compared many at once
STRIP = 256  # words multiplied with others at once
PAIRS = "word string, n_near long, form_n long, form string"


def letter_counts(codes: np.ndarray, owners: np.ndarray, words: int) -> np.ndarray:
    """How often each letter occurs in each word: one row per word."""
    letters, column = np.unique(codes, return_inverse=True)
    counts = np.bincount(owners * len(letters) + column, minlength=words * len(letters))
    return counts.reshape(words, -1).astype(np.float32)


class Block:
    """Words sorted by block, with what it takes to compare them."""

    def __init__(self, words: pa.Array):
        text = "".join(words.to_pylist())
        self.lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        owners = np.repeat(np.arange(len(words)), self.lengths)
        self.letters = letter_counts(codes, owners, len(words))
        self.squares = (self.letters ** 2).sum(axis=1)
        self.codes, self.starts = codes, np.cumsum(self.lengths) - self.lengths
        # Words of usual length side by side, with room for an end that no letter equals.
        usual = self.lengths[owners] <= USUAL_LENGTH
        owners, codes, place = owners[usual], codes[usual], (np.arange(len(codes)) - self.starts[owners])[usual]
        self.forward, self.backward = (np.zeros((len(words), USUAL_LENGTH + 1), np.uint32) for _ in range(2))
        self.forward[owners, place] = codes
        self.backward[owners, self.lengths[owners] - 1 - place] = codes

    def close(self, rows: slice, others: slice) -> tuple[np.ndarray, np.ndarray]:
        """Pairs whose letter counts are at a squared distance of two at most."""
        products = self.letters[rows] @ self.letters[others].T
        products *= -2
        products += self.squares[rows, None]
        products += self.squares[others]
        a, b = np.nonzero(products <= 2.5)
        return a + rows.start, b + others.start

    def shared(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many letters each two words have in common at their beginning and at their end."""
        begin, end = ((side[a] != side[b]).argmax(axis=1) for side in (self.forward, self.backward))
        for i in np.flatnonzero(self.lengths[a] + self.lengths[b] > 2 * USUAL_LENGTH - 1):
            one, other = (self.codes[self.starts[x]:self.starts[x] + self.lengths[x]] for x in (a[i], b[i]))
            size = min(len(one), len(other))
            begin[i] = np.append(one[:size] != other[:size], True).argmax()
            end[i] = np.append(one[::-1][:size] != other[::-1][:size], True).argmax()
        return begin, end


def near_pairs(words: pa.Array, block: np.ndarray, length: np.ndarray, at_end: np.ndarray,
               tile_side: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all near words within each block, each pair once.

    Rows are sorted by `block`. A block compares words of `length` with each other and
    with those one longer, which share half of their letters at the beginning, or at the
    end if `at_end`. Where `tile_side` is 1 or 2, only words of different sides are compared.
    """
    data = Block(words)
    ends = np.searchsorted(block, block, "right")
    found = []
    for start in range(0, len(words), STRIP):
        stop = min(start + STRIP, len(words))
        # Small blocks are multiplied together; pairs of different blocks are dropped below.
        last = int(ends[stop - 1])
        for other in range(start, last, STRIP * 16):
            a, b = data.close(slice(start, stop), slice(other, min(other + STRIP * 16, last)))
            keep = (a < b) & (block[a] == block[b]) & ((tile_side[a] == 0) | (tile_side[a] != tile_side[b]))
            keep &= np.minimum(data.lengths[a], data.lengths[b]) == length[a]
            a, b = a[keep], b[keep]
            begin, end = data.shared(a, b)
            shorter, longer = (f(data.lengths[a], data.lengths[b]) for f in (np.minimum, np.maximum))
            # What both sides leave is one letter of the longer word; what a block of
            # beginnings holds, the one of endings leaves to it.
            near = (begin + end >= longer - 1) & ~(at_end[a] & (begin >= shorter // 2))
            found.append((a[near], b[near]))
    return tuple(np.concatenate(side) for side in zip(*found)) if found else (np.zeros(0, int),) * 2


def best_forms(words: pa.Array, counts: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each word with near ones: its position, how many they are, and the position of the most frequent."""
    own, other = np.concatenate([a, b]), np.concatenate([b, a])
    rank = np.empty(len(words), np.int64)  # UTF-8 sorts as code points do
    rank[pc.array_sort_indices(words.cast(pa.binary())).to_numpy()] = np.arange(len(words))
    order = np.lexsort((rank[other], -counts[other], own))
    own, other = own[order], other[order]
    firsts = np.flatnonzero(np.diff(own, prepend=-1))
    return own[firsts], np.diff(np.append(firsts, len(own))), other[firsts]


def _compare(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Near words of each block; the rows of a block follow each other."""
    def results(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        words, block = rows["word"].chunk(0), rows["block"].to_numpy()
        counts = rows["n"].to_numpy()
        a, b = near_pairs(words, np.cumsum(np.diff(block, prepend=block[0]) != 0), rows["length"].to_numpy(),
                          rows["at_end"].to_numpy(), rows["side"].to_numpy())
        own, near, form = best_forms(words, counts, a, b)
        return pa.RecordBatch.from_arrays([words.take(pa.array(own)), pa.array(near, pa.int64()), pa.array(counts[form]),
                                           words.take(pa.array(form))], schema=schema)

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        # The last block of a batch may go on in the next one.
        block = batch["block"].to_numpy()
        cut = int(np.flatnonzero(np.diff(block, prepend=block[0] - 1))[-1])
        if waiting and (cut or block[0] != waiting[-1]["block"][-1].as_py()):
            if cut == 0:
                yield results(pa.Table.from_batches(waiting))
                waiting = []
            else:
                yield results(pa.Table.from_batches([*waiting, batch.slice(0, cut)]))
                waiting, batch = [], batch.slice(cut)
        elif cut:
            yield results(pa.Table.from_batches([batch.slice(0, cut)]))
            batch = batch.slice(cut)
        waiting.append(batch)
    if waiting:
        yield results(pa.Table.from_batches(waiting))


def word_blocks(words: DataFrame, most: int = MOST_TILED) -> DataFrame:
    """The words by block: `block`, `length`, `at_end`, `side`, `word` and `n`.

    A block of more than `most` words is split by hash, and each two parts meet in a tile.
    """
    size = F.length("word")
    lengths = F.explode(F.array(size, size - 1)).alias("length")  # with those as long and one longer, or one shorter
    half = (F.col("length") / 2).cast("int")
    keyed = words.select("word", "n", lengths).select("word", "n", "length", F.explode(F.array(
        F.struct(F.lit(False).alias("at_end"), F.substring("word", F.lit(1), half).alias("half")),
        F.struct(F.lit(True).alias("at_end"), F.expr("right(word, int(length / 2))").alias("half")))).alias("key")).select(
        "word", "n", "length", "key.at_end", F.xxhash64("length", "key.at_end", "key.half").alias("key"))
    # Bounded: one row for each `most` rows at the very least.
    large = keyed.groupBy(F.col("key").alias("large")).count().where(F.col("count") > most).select(
        "large", F.ceil(F.col("count") / most).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    tile = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(
        F.xxhash64("key", F.least(other, part), F.greatest(other, part)).alias("block"),
        F.when(other == part, 0).when(other > part, 1).otherwise(2).alias("side")))
    alone = F.array(F.struct(F.col("key").alias("block"), F.lit(0).alias("side")))
    return keyed.join(F.broadcast(large), F.col("key") == F.col("large"), "left").select(
        F.inline(F.when(F.col("parts").isNull(), alone).otherwise(tile)), "length", "at_end", "word", "n")


def group_variants(words: DataFrame, times: int = 10, most: int = MOST_TILED) -> DataFrame:
    """One row per word: `word`, `form`, `root`, `n`, `n_near` and `form_n`.

    `words` has distinct words of at least two characters and their counts `n`. A word's
    form is its most frequent near word, the smallest by code point of equals, if that is
    at least `times` as frequent; its root is where forms lead in the end, or the word
    itself. Words without near ones stay, and an empty table gives an empty table.
    """
    blocks = word_blocks(words, most).repartition("block").sortWithinPartitions("block")
    found = blocks.mapInArrow(functools.partial(_compare, schema=arrow_schema(PAIRS)), PAIRS)
    # Of equal counts, the smallest word: the largest of structs would be the largest word.
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    near = found.groupBy(F.col("word").alias("near")).agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    common = -F.col("best.less") >= times * F.col("n")
    formed = words.join(near, F.col("word") == F.col("near"), "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.col("best.form")).alias("form"),
        F.when(common, -F.col("best.less")).alias("form_n")).checkpoint()

    # Every form is `times` as frequent as its word, so paths are short; each turn doubles their reach.
    steps = formed.where("form is not null").select("word", F.col("form").alias("root"))
    reach = 1
    while times ** reach < 1 << 63:
        onward = steps.select(F.col("word").alias("via"), F.col("root").alias("next"))
        steps = steps.join(onward, F.col("root") == F.col("via"), "left").select(
            "word", F.coalesce("next", "root").alias("root")).checkpoint()
        reach *= 2
    return formed.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                                                     "n_near", "form_n")


def count_words(docs: DataFrame, least_length: int = 7, least_count: int = 2, error_rate: int | None = None,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The words of all whole texts, `word`, and how often they occur, `n`.

    Words are runs of Latin letters with A-Z in lower case; null has none. With an
    `error_rate`, one run of so many lacks a letter, chosen by a checksum of the document
    and the run, as misspellings to measure the grouping by.
    """
    runs = docs.select(F.col(id_col).alias("id"), F.explode(F.regexp_extract_all(
        F.col(text_col).cast("string"), F.lit(f"[A-Za-z\\u00C0-\\u00FF]{{{least_length},}}"), F.lit(0))).alias("run"))
    word: Column = fold_ascii(F.col("run"))
    if error_rate is not None:
        runs = runs.select("id", word.alias("run")).withColumn(
            "sum", F.crc32(F.concat(F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(":"), "run").cast("binary")))
        at = (F.col("sum") % F.length("run")).cast("int")
        cut = F.concat(F.substring("run", F.lit(1), at), F.substring("run", at + 2, F.length("run")))
        word = F.when(F.col("sum") % error_rate == 0, cut).otherwise(F.col("run"))
    return runs.select(word.alias("word")).where(F.length("word") >= least_length).groupBy("word").agg(
        F.count("*").alias("n")).where(F.col("n") >= least_count)
