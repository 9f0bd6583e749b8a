"""Near-duplicate documents by a Jaccard join on word shingles.

Two documents are linked when their sets of shingles share at least a given percentage
of their union. The join works in three steps:

1. Candidates. Each set gives a fixed number of keys, whatever its size. A key stands for
   the least shingles by several hashes at once, so two sets have it in common with a
   probability that falls steeply with their similarity: linked sets share a key but for
   one pair in a billion at the very threshold, and sets that share a passage hardly ever
   do. Candidates of candidates form clusters.
2. Tiles. Each cluster is sorted by size and cut into blocks; pairs of blocks near enough
   in size are compared, each in a task of its own. Bitmaps of hashed shingles bound the
   overlap of two sets from above, and only pairs that could still be linked are compared
   shingle by shingle. Documents already linked through others are not compared again.
3. The links' connected components are the groups.

Documents with equal sets are represented by the one with the smallest id throughout.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from talentlake.llm.batches import arrow_schema, documents, give_back_memory, split_words, text_slices
from talentlake.llm.bloom import ask_filter, drop_keys, key_filter
from talentlake.llm.components import connected_components

MISSED = 1e-9  # of the pairs that are only just linked
KEY_HASHES = 6  # behind each key; more part unlike sets better, but take more keys
BLOCK = 4_000_000  # shingles of a block, where each set counts as SET_COST more
SET_COST = 1000
BITMAP_WORDS = 64  # of 64 bits


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles as sorted hashes.

    A-Z count as a-z. A text of fewer than `width` words has all of them as one shingle,
    and one without words has none.
    """
    distinct, places, ends = split_words(pc.ascii_lower(texts))
    real = pc.greater(pc.binary_length(distinct), 0).to_numpy(zero_copy_only=False)[places]
    ends = np.concatenate([[0], np.cumsum(real)])[ends]
    hashes = pd.util.hash_array(distinct.to_numpy(zero_copy_only=False), categorize=False)[places[real]]
    for words in documents(hashes, ends):
        size = min(width, len(words))
        if not size:
            yield words
            continue
        shingles = np.full(len(words) - size + 1, size, np.uint64)
        for i in range(size):
            shingles = mix(shingles + words[i:len(words) - size + 1 + i])
        yield np.unique(shingles)


def key_hashes(percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Factors and addends of the hashes behind the keys: a row per key, for linking at a percentage."""
    shared = (min(percent, 99) / 100) ** KEY_HASHES
    keys = math.ceil(math.log(MISSED) / math.log1p(-shared))
    numbers = mix(np.arange(1, keys * KEY_HASHES + 1, dtype=np.uint64)).reshape(keys, KEY_HASHES)
    return (numbers | np.uint64(1)).astype(np.uint32), (numbers >> np.uint64(32)).astype(np.uint32)


def candidate_keys(shingles: np.ndarray, hashes: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The keys of a set that isn't empty, of which a linked set has at least one too."""
    factors, addends = (x.reshape(-1, 1) for x in hashes)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(factors.size, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(short), 1024):  # so that the products fit in the cache
        products = factors * short[start:start + 1024]
        products += addends
        np.minimum(least, products.min(axis=1), out=least)
    keys = mix(np.arange(factors.size // KEY_HASHES, dtype=np.uint64))
    for column in least.reshape(-1, KEY_HASHES).T:
        keys = mix(keys + column)
    return keys


def _describe(batches: Iterator[pa.RecordBatch], width: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Per text, the size of its set and a name that only equal sets share."""
    for batch in text_slices(batches, "text"):
        sizes, sets = [], []
        for shingles in shingle_sets(batch["text"], width):
            sizes.append(len(shingles))
            sums = [int(mix(shingles + np.uint64(s)).sum(dtype=np.uint64)) for s in (11, 12)]
            sets.append(f"{len(shingles)}-{sums[0]:x}-{sums[1]:x}")
        columns = [batch["id"], pa.array(sizes, pa.int64()), pa.array(sets)]
        yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, schema)], schema=schema)


def _keys(batches: Iterator[pa.RecordBatch], width: int, percent: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """One row per candidate key of a text."""
    hashes = key_hashes(percent)
    for batch in text_slices(batches, "text"):
        keys = [candidate_keys(s, hashes) if len(s) else s for s in shingle_sets(batch["text"], width)]
        owner = pa.array(np.repeat(np.arange(len(keys)), [len(k) for k in keys]))
        found = pa.array(np.concatenate(keys).astype(np.uint64).view(np.int64))
        yield pa.RecordBatch.from_arrays([batch["id"].take(owner).cast(schema[0].type), found], schema=schema)


def linked_groups(sets: list[np.ndarray], percent: int, blocks: list[int]) -> np.ndarray:
    """A group number for each set, equal for sets that links connect.

    If the sets come from two blocks, only sets of different blocks are compared.
    """
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    side = np.array([blocks[i] for i in order])
    apart = len(set(blocks)) > 1
    sizes = np.array([len(sets[i]) for i in order])
    bitmaps = np.zeros((len(sets), BITMAP_WORDS * 64), np.uint8)
    for row, i in zip(bitmaps, order):
        row[sets[i] % np.uint64(BITMAP_WORDS * 64)] = 1
    bitmaps = np.packbits(bitmaps, axis=1).view(np.uint64)
    group = np.arange(len(sets))
    for i in range(1, len(sets)):
        first = np.searchsorted(sizes[:i], -(-sizes[i] * percent // 100))
        wanted = group[first:i] != group[i]
        near = first + np.flatnonzero(wanted & (side[first:i] != side[i]) if apart else wanted)
        # Each bit that only one of the two has stands for a shingle that the other lacks.
        only = np.bitwise_count(bitmaps[i] & ~bitmaps[near]).sum(axis=1, dtype=np.int64)
        other = np.bitwise_count(bitmaps[near] & ~bitmaps[i]).sum(axis=1, dtype=np.int64)
        most = np.minimum(sizes[i] - only, sizes[near] - other)
        hopeful = near[100 * most >= percent * (sizes[i] + sizes[near] - most)]
        while len(hopeful):
            j, hopeful = hopeful[0], hopeful[1:]
            shared = len(np.intersect1d(sets[order[i]], sets[order[j]], assume_unique=True))
            if 100 * shared >= percent * (sizes[i] + sizes[j] - shared):
                group[group == group[j]] = group[i]
                hopeful = hopeful[group[hopeful] != group[i]]
    found = np.empty_like(group)
    found[order] = group
    return found


def _compare(batches: Iterator[pa.RecordBatch], width: int, percent: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Each set of a tile with the smallest id that links lead to there; a tile's rows follow each other."""
    rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in ("tile", "id", "text", "block"))))
    for _, members in itertools.groupby(rows, key=lambda r: r[0]):
        _, ids, texts, blocks = zip(*members)
        # A few texts at a time, as splitting them takes much more memory than their sets.
        sets = [s for part in itertools.batched(texts, 500) for s in shingle_sets(pa.array(part, pa.string()), width)]
        groups = linked_groups(sets, percent, blocks).tolist()
        least: dict[int, object] = {}
        for own, group in zip(ids, groups):
            least[group] = min(own, least.get(group, own))
        links = [(own, least[group]) for own, group in zip(ids, groups) if own != least[group]]
        if links:
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*links), schema)], schema=schema)
    give_back_memory()


def tiles(clusters: DataFrame, percent: int, block: int = BLOCK) -> DataFrame:
    """Assign the sets of each cluster to `tile`s, so that any two near enough in size share one.

    `clusters` has `id`, `cluster` and `size`. A set lies in as many tiles as there are
    blocks near its own in size; most clusters are a single block. A block has a bounded
    number of sets and of shingles in them.
    """
    cost = F.sum(F.col("size") + SET_COST).over(
        Window.partitionBy("cluster").orderBy("size", "id").rowsBetween(Window.unboundedPreceding, 0))
    placed = clusters.withColumn("block", F.floor(cost / block))
    blocks = placed.groupBy("cluster", "block").agg(F.min("size").alias("low"), F.max("size").alias("high"))
    others = blocks.select("cluster", F.col("block").alias("next"), F.col("low").alias("next_low"))
    pairs = blocks.join(others, "cluster").where(f"next >= block and next_low * {percent} <= high * 100").select(
        "cluster", F.struct("cluster", "block", "next").alias("tile"), F.explode(F.array_distinct(
            F.array("block", "next"))).alias("block"))
    return placed.join(pairs, ["cluster", "block"]).select("id", "tile", "block")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per document: id, `n_shingles` and `component_id`, the smallest id that links lead to.

    Null texts and texts without words are linked with nothing. Ids are taken to be
    unique; a null id stays alone.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = source.schema["id"].dataType.simpleString()

    described = f"id {id_type}, size long, set string"
    stored = source.mapInArrow(functools.partial(_describe, width=width, schema=arrow_schema(described)),
                               described).checkpoint()
    # Of equal sets, one goes on.
    named = stored.where("size > 0").groupBy("set").agg(F.min("id").alias("first"))
    copies = stored.join(named, "set").where("id != first").select("id")
    single = drop_keys(source.where("id is not null"), "id", copies)

    keyed = f"id {id_type}, key long"
    keys = single.mapInArrow(functools.partial(_keys, width=width, percent=percent, schema=arrow_schema(keyed)), keyed)
    least = F.first("id").over(Window.partitionBy("key").orderBy("id"))
    clusters = connected_components(keys.select(F.col("id").alias("a"), least.alias("b"))).checkpoint()

    members = clusters.select(F.col("node").alias("id"), F.col("component").alias("cluster")).join(
        stored.select("id", "size"), "id")
    # The filter spares the texts of all other documents the shuffle. Texts are smaller than
    # their sets, so the sets are made again where they are compared.
    texts = ask_filter(source, "id", key_filter(clusters, "node"), "maybe").where("maybe").select("id", "text")
    link = f"a {id_type}, b {id_type}"
    compare = functools.partial(_compare, width=width, percent=percent, schema=arrow_schema(link))
    links = tiles(members, percent).join(texts, "id").repartition("tile").sortWithinPartitions("tile").select(
        "tile", "id", "text", "block").mapInArrow(compare, link)

    groups = connected_components(links)
    named = named.join(groups, F.col("first") == F.col("node"), "left").select(
        "set", F.coalesce("component", "first").alias("component"))
    return stored.select("id", "size", "set").join(named, "set", "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"))
