"""Bloom filters of a fixed size, made and asked with built-in functions.

A filter is a table of at most `bitmaps` rows with 4 KB of bits each, so it can be
broadcast whatever the number of keys in it. A full filter lets more rows through that
are not in it, but never holds back one that is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITMAP_BITS = 32768  # bits of one bitmap made by bitmap_construct_agg
BITMAPS = 2048  # 8 MB
HASHES = 2


def cells(key: Column, bitmaps: int = BITMAPS) -> list[Column]:
    """The bits that stand for a key."""
    return [F.pmod(F.xxhash64(key, F.lit(i)), F.lit(bitmaps * BITMAP_BITS)) for i in range(HASHES)]


def bit_table(set_cells: DataFrame) -> DataFrame:
    """The filter with the bits in column `cell` set."""
    return set_cells.groupBy(F.expr(f"cell div {BITMAP_BITS}").alias("bitmap")).agg(
        F.bitmap_construct_agg(F.col("cell") % BITMAP_BITS).alias("bits"))


def key_filter(keys: DataFrame, key_col: str, bitmaps: int = BITMAPS) -> DataFrame:
    """The filter of all values of a column."""
    return bit_table(keys.select(F.explode(F.array(*cells(F.col(key_col), bitmaps))).alias("cell")))


def ask_filter(rows: DataFrame, key_col: str, table: DataFrame, answer: str, bitmaps: int = BITMAPS) -> DataFrame:
    """Add `answer`: false only if the row's key is surely not in the filter."""
    found = []
    for i, cell in enumerate(cells(F.col(key_col), bitmaps)):
        side = table.select(F.col("bitmap").alias(f"_bitmap_{i}"), F.col("bits").alias(f"_bits_{i}"))
        rows = rows.withColumn(f"_cell_{i}", cell)
        # Bounded: at most `bitmaps` rows of 4 KB.
        rows = rows.join(F.broadcast(side), F.expr(f"_cell_{i} div {BITMAP_BITS}") == F.col(f"_bitmap_{i}"), "left")
        byte = F.substring(f"_bits_{i}", F.expr(f"_cell_{i} % {BITMAP_BITS} div 8 + 1"), F.lit(1))
        bit = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (F.col(f"_cell_{i}") % 8).cast("int"))
        found.append(F.coalesce(bit == 1, F.lit(False)))
    return rows.withColumn(answer, reduce(Column.__and__, found)).drop(
        *[f"_{name}_{i}" for i in range(HASHES) for name in ("cell", "bitmap", "bits")])


def drop_keys(rows: DataFrame, key_col: str, keys: DataFrame) -> DataFrame:
    """The rows whose key isn't in `keys` (a single column), with all their columns.

    Rows that the filter clears aren't shuffled. Rows with a null key stay.
    """
    kept = rows.select(F.struct("*").alias("row"), F.col(key_col).alias("key"))
    asked = ask_filter(kept, "key", key_filter(keys, keys.columns[0]), "maybe")
    checked = asked.where("maybe").join(keys.toDF("dropped"), F.col("key") == F.col("dropped"), "left_anti")
    return asked.where("not maybe").select("row.*").unionAll(checked.select("row.*"))
