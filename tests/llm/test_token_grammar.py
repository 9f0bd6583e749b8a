"""Grammar compression of token ids, on small made-up sequences."""

import numpy as np
import pytest

from talentlake.llm.token_files import LEAST_COUNT, compress, expand, rule_lengths


def packed(docs):
    ids = np.array([i for d in docs for i in d], np.uint32)
    return ids, np.cumsum([len(d) for d in docs])


def test_long_repeats_become_one_symbol():
    passage = list(range(1, 501))
    ids, ends = packed([[600 + i, *passage, 700 + i] for i in range(20)])
    symbols, rules, first = compress(ids, ends)
    assert len(symbols) == 60 and rule_lengths(rules, first).max() == 500
    assert np.array_equal(expand(symbols, rules, first), ids)


@pytest.mark.parametrize("length", [0, 1, 2, 3, 63, 64, 1000])
def test_runs_of_one_id(length):
    ids, ends = packed([[5] * length, [], [7], [5] * length, [5, 7] * 30])
    symbols, rules, first = compress(ids, ends)
    assert np.array_equal(expand(symbols, rules, first), ids)
    assert len(symbols) < 100


def test_no_pair_is_left_that_is_frequent_and_none_crosses_documents():
    rng = np.random.default_rng(1)
    docs = [rng.integers(0, 4, n).tolist() for n in rng.integers(0, 50, 200)]
    ids, ends = packed(docs)
    symbols, rules, first = compress(ids, ends)
    lengths = np.ones(len(symbols), int)
    lengths[symbols >= first] = rule_lengths(rules, first)[symbols[symbols >= first] - first]
    upto = np.cumsum(lengths)
    assert set(ends[ends > 0]) <= set(upto)
    pairs = [(a, b) for a, b, end in zip(symbols.tolist(), symbols[1:].tolist(), upto) if end not in set(ends) and a != b]
    assert max(pairs.count(p) for p in set(pairs)) < LEAST_COUNT
    assert np.array_equal(expand(symbols, rules, first), ids)
