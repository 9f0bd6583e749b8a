"""Token-id files compressed by Re-Pair grammars, with access to single documents.

Documents are sorted by id and their token ids are laid end to end in segments. In each
segment, frequent pairs of neighbouring ids are replaced by new symbols, over and over:
a rule says which pair a symbol stands for, and pairs may hold symbols of earlier rules.
No pair crosses the end of a document, so one document is decoded without its
neighbours. A file is a Parquet file with one row per segment:

- `task`, `start`: the writing task, and the ids that it wrote before this segment
- `doc_ids`: the documents' ids
- `tokens`, `token_ends`: the segment's ids, and where each document ends among them
- `first_rule`: the symbol of the first rule; lower symbols are token ids
- `rules`: two symbols for each rule
- `rule_lengths`: how many ids each rule expands to; with these, the symbols of any
  document are found without decoding what comes before
- `symbols`: the compressed ids

All binary columns hold unsigned 32-bit little-endian numbers.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from talentlake.llm.batches import WordTokenizer, arrow_schema, documents, text_slices

RULES_PER_ROUND = 2048
LEAST_COUNT = 8  # a rule takes about the room of three symbols
SEGMENT = ("task long, start long, tokens long, doc_ids array<{id}>, token_ends binary, first_rule long, "
           "rules binary, rule_lengths binary, symbols binary")


def _pairs(symbols: np.ndarray, inside: np.ndarray, base: int) -> np.ndarray:
    """Each symbol and the next as one number, symbol * base + next, where both are inside one document."""
    kind = np.uint32 if base <= 1 << 16 else np.uint64  # small numbers are sorted faster
    pairs = symbols[:-1].astype(kind)
    pairs *= kind(base)
    pairs += symbols[1:]
    return pairs[inside[:-1]]


def _frequent_pairs(keys: np.ndarray) -> np.ndarray:
    """The pairs that occur often, most frequent first."""
    keys = np.sort(keys)
    firsts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
    counts = np.diff(np.append(firsts, len(keys)))
    often = np.flatnonzero(counts >= LEAST_COUNT)
    order = often[np.lexsort((keys[firsts[often]], -counts[often]))]
    return keys[firsts[order]]


def _compatible(pairs: np.ndarray, base: int) -> list[tuple[int, int]]:
    """Pairs of which no two can overlap: each symbol stands only left or only right.

    A symbol that pairs with itself is in no other pair.
    """
    left: set[int] = set()
    right: set[int] = set()
    chosen = []
    for pair in pairs.tolist():
        a, b = divmod(pair, base)
        if a not in right and b not in left and (a != b or a not in left and a not in right):
            left.add(a)
            right.add(b)
            chosen.append((a, b))
            if len(chosen) == RULES_PER_ROUND:
                break
    return chosen


def compress(ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Symbols, the rules as pairs of symbols, and the first rule's symbol.

    The ids of each document end where `ends` says. Each round replaces many frequent
    pairs at once, chosen so that their occurrences never overlap, until none is frequent.
    """
    symbols = ids.astype(np.uint32)
    inside = np.ones(len(ids), bool)  # whether the next symbol is of the same document
    inside[ends[np.diff(ends, prepend=0) > 0] - 1] = False
    first = next_rule = int(ids.max()) + 1 if len(ids) else 1
    rules = [np.zeros((0, 2), np.uint32)]
    while chosen := _compatible(_frequent_pairs(_pairs(symbols, inside, next_rule)), next_rule):
        rules.append(np.array(chosen, np.uint32))
        # Few symbols stand left and few right, so a small table holds the rule of each two.
        sides = [np.unique(side) for side in rules[-1].T]
        places = np.zeros((2, next_rule), np.uint16)
        for place, side in zip(places, sides):
            place[side] = np.arange(1, len(side) + 1)
        table = np.zeros((len(sides[0]) + 1, len(sides[1]) + 1), np.uint32)
        table[places[0][rules[-1][:, 0]], places[1][rules[-1][:, 1]]] = next_rule + np.arange(len(chosen))
        is_left, is_right = (place > 0 for place in places)
        at = np.flatnonzero(is_left[symbols[:-1]] & is_right[symbols[1:]] & inside[:-1])
        found = table[places[0][symbols[at]], places[1][symbols[at + 1]]]
        at, found = at[found > 0], found[found > 0]
        # In a run of one symbol, every other pair is replaced. No other pairs adjoin.
        new_run = np.diff(at, prepend=-2) != 1
        place = np.arange(len(at)) - np.flatnonzero(new_run)[np.cumsum(new_run) - 1]
        at, found = at[place % 2 == 0], found[place % 2 == 0]
        symbols[at] = found
        inside[at] = inside[at + 1]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols, inside = symbols[keep], inside[keep]
        next_rule += len(chosen)
    return symbols, np.concatenate(rules), first


def rule_lengths(rules: np.ndarray, first_rule: int) -> np.ndarray:
    """How many ids each rule expands to."""
    lengths = [1] * len(rules)
    for i, (a, b) in enumerate(rules.tolist()):
        lengths[i] = sum(lengths[s - first_rule] if s >= first_rule else 1 for s in (a, b))
    return np.array(lengths, np.uint32)


def expand(symbols: np.ndarray, rules: np.ndarray, first_rule: int) -> np.ndarray:
    """The ids that the symbols stand for."""
    while len(nested := np.flatnonzero(symbols >= first_rule)):
        pairs = rules[symbols[nested] - first_rule]
        symbols = np.insert(symbols, nested + 1, pairs[:, 1])
        symbols[nested + np.arange(len(nested))] = pairs[:, 0]
    return symbols


def document_symbols(symbols: np.ndarray, lengths: np.ndarray, first_rule: int,
                     starts: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """The symbols of documents that lie from `starts` to `ends` among the ids."""
    is_rule = symbols >= first_rule
    widths = np.ones(len(symbols), np.int64)
    widths[is_rule] = lengths[symbols[is_rule] - first_rule]
    upto = np.concatenate([[0], np.cumsum(widths)])
    return [symbols[a:b] for a, b in zip(np.searchsorted(upto, starts), np.searchsorted(upto, ends))]


def _binary(values: np.ndarray) -> bytes:
    return values.astype("<u4").tobytes()


def _numbers(values: pa.Scalar) -> np.ndarray:
    return np.frombuffer(values.as_buffer(), "<u4")


def _write(batches: Iterator[pa.RecordBatch], path: str, end_id: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    task, start = TaskContext.get().partitionId(), 0
    for batch in text_slices(batches, "text"):
        ids, ends = WordTokenizer.shared(path).encode(batch["text"], end_id)
        symbols, rules, first = compress(ids, ends)
        row = [task, start, len(ids), batch["id"].to_pylist(), _binary(ends), first, _binary(rules),
               _binary(rule_lengths(rules, first)), _binary(symbols)]
        yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, schema)], schema=schema)
        start += len(ids)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 2,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every document, append `end_id` and store all ids in ascending order of document id.

    Null counts as the empty text. Null ids come first, and rows that share an id
    follow each other. An empty table gives a folder without segments.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    segment = SEGMENT.format(id=source.schema["id"].dataType.simpleString())
    run = functools.partial(_write, path=tokenizer_path, end_id=end_id, schema=arrow_schema(segment))
    source.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(run, segment).write.parquet(path)


def _read(batches: Iterator[pa.RecordBatch], wanted: frozenset | None, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in (dict(zip(batch.schema.names, values)) for values in zip(*batch.columns)):
            symbols, rules = _numbers(row["symbols"]), _numbers(row["rules"]).reshape(-1, 2)
            ends, first = _numbers(row["token_ends"]).astype(np.int64), row["first_rule"].as_py()
            starts, doc_ids = np.concatenate([[0], ends[:-1]]), row["doc_ids"].values
            if wanted is None:
                own = list(documents(expand(symbols, rules, first), ends))
            else:
                keep = np.array([d in wanted for d in doc_ids.to_pylist()])
                doc_ids, starts, ends = doc_ids.filter(pa.array(keep)), starts[keep], ends[keep]
                parts = document_symbols(symbols, _numbers(row["rule_lengths"]), first, starts, ends)
                own = [expand(part, rules, first) for part in parts]
            columns = [[row["task"].as_py()] * len(own), doc_ids, starts + row["start"].as_py(), [x.tobytes() for x in own]]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def read_token_files(spark: SparkSession, path: str, doc_ids: Sequence | None = None) -> DataFrame:
    """One row per document: `doc_id`, `start` (the ids of all documents before it) and `ids`.

    With `doc_ids`, only these documents are decoded.
    """
    segments = spark.read.parquet(path)
    # One row per task that wrote, with the ids that all tasks before it wrote.
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = segments.groupBy("task").agg(F.sum("tokens").alias("tokens")).select(
        "task", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("before"))
    id_type = segments.schema["doc_ids"].dataType.elementType.simpleString()
    out = f"task long, doc_id {id_type}, start long, ids binary"
    run = functools.partial(_read, wanted=None if doc_ids is None else frozenset(doc_ids), schema=arrow_schema(out))
    return segments.mapInArrow(run, out).join(F.broadcast(offsets), "task").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "ids")
