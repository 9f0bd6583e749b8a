"""Filter audits, spelling variants and byte-level tokens against brute force and round trips.

All texts are made up for the tests.
"""

import hashlib
import itertools
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from talentlake.llm import byte_bpe, filter_audit, queries, spelling_variants
from talentlake.llm.batches import documents
from talentlake.session import fresh_folder

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), queries.RANKS_FILE)


def store(spark, rows, labels=()):
    """A folder of tables with these documents (doc_id, text, lang), one column clashing with a name in use."""
    root = fresh_folder(spark, "tables")
    spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, lang string, word string").repartition(
        3).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


def expected_audit(rows, labels):
    first = {}
    for i, text, _ in sorted(rows):
        first.setdefault(text or "", i)
    failing = {}
    for i, text, lang in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failing[i] = (lang or "", {f for f, bad in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": re.search(r"[#$%&*|]", text),
            "E": first[text] < i}.items() if bad})
    good, toxic = ({i for i, *v in labels if v[k] == 1} for k in (0, 1))
    out, totals = {}, Counter()
    for part in {p for p, _ in failing.values()}:
        own = {i: f for i, (p, f) in failing.items() if p == part}
        for order in itertools.permutations("ABCDE"):
            left = set(own)
            for step, f in enumerate(order, 1):
                gone = {i for i in left if f in own[i]}
                left -= gone
                totals[part, f] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(f in x for x in own.values()) - len(gone),
                    sum(x == {f} for x in own.values()), len(gone & good), len(gone & toxic)]
    return {k: (*v, totals[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_filter_audit_equals_applying_every_order(spark):
    draw = random.Random(1)
    texts = [None, "", "A B C", "a " * 300, "x\ny\n" * 200]
    for _ in range(60):
        words = ["w%d" % draw.randint(0, draw.choice([20, 5000])) for _ in range(draw.choice([50, 199, 200, 300]))]
        words += ["BIG"] * draw.choice([0, 0, 5, 50])
        texts.append(" ".join(words) + draw.choice(["", "#", " $ "]))
    texts += draw.choices(texts, k=40)
    rows = [(i, t.upper() if t and i % 7 == 0 else t, [None, "en", "fr"][i % 3]) for i, t in enumerate(texts)]
    labels = [(i, draw.choice([0, 1, None]), draw.choice([0, 1, None])) for i in range(0, len(rows), 2)]
    found = queries.filter_interactions(spark, store(spark, rows, labels)).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == expected_audit(rows, labels)
    assert len(found) == 3 * 600
    assert queries.filter_interactions(spark, store(spark, [])).count() == 0


def test_shapley_values_average_all_orders():
    draw = random.Random(2)
    for n in range(1, 6):
        removed = [0, *(draw.randint(0, 10**15) for _ in range((1 << n) - 1))]
        sums = [0] * n
        orders = list(itertools.permutations(range(n)))
        for order in orders:
            before = 0
            for i in order:
                sums[i] += removed[before | 1 << i] - removed[before]
                before |= 1 << i
        assert [v * len(orders) for v in filter_audit.shapley_values(removed)] == sums


def near(a, b):
    """Whether one edit makes two different words equal."""
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected_variants(counts):
    out = {}
    for word, n in counts.items():
        others = [w for w in counts if near(w, word)]
        form = min(others, key=lambda w: (-counts[w], w), default=None)
        out[word] = [form if form and counts[form] >= 10 * n else None, None, n, len(others), None]
    for word, row in out.items():
        root = word
        while out[root][0]:
            root = out[root][0]
        row[1], row[4] = root, row[0] and counts[row[0]]
    return {w: tuple(r) for w, r in out.items()}


@pytest.mark.parametrize("most", [5, 40])
def test_variants_equal_comparing_all_words(spark, most, monkeypatch):
    monkeypatch.setattr(spelling_variants, "USUAL_LENGTH", most)  # few and all words are of unusual length
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7" if most == 5 else "10000")
    draw = random.Random(3)
    words = {"".join(draw.choices("abé", k=draw.randint(7, 9))) for _ in range(400)}
    words |= {"a" * 7, "a" * 8, "a" * 5000, "a" * 5001, "b" + "a" * 4999}
    counts = {w: draw.choice([2, 2, 3, 20, 30, 400, 5000]) for w in words}
    table = spark.createDataFrame([*counts.items()], "word string, n long").repartition(3)
    found = {r.word: tuple(r)[1:] for r in spelling_variants.group_variants(table, most=most).collect()}
    assert found == expected_variants(counts)
    assert any(r[1] != r[0] for r in found.values() if r[0])  # a root beyond the form
    assert spelling_variants.group_variants(table.limit(0)).count() == 0


def test_counted_words_with_planted_errors(spark):
    draw = random.Random(4)
    vocabulary = ["Ourivesaria", "élévation", "COMPANHIA", "Wörter×buch", "curto", "exatamente", "sete777letras"]
    rows = [(i, draw.choice([" ", "-", "\n"]).join(draw.choices(vocabulary, k=200)), "pt") for i in range(150)] + [
        (900, None, None), (901, "", None), (902, "sozinhapalavra", None)]
    counts = Counter()
    for i, text, _ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{i}:{run}".encode())
            counts[run[:h % len(run)] + run[h % len(run) + 1:] if h % 31 == 0 else run] += 1
    expected = expected_variants({w: n for w, n in counts.items() if len(w) >= 7 and n >= 2})
    found = queries.word_variants(spark, store(spark, rows)).collect()
    assert {r.word: tuple(r)[1:] for r in found} == expected
    assert any(r.form for r in found)


def test_byte_tokens_equal_those_of_another_library(spark):
    import tiktoken

    other = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(RANKS), special_tokens={})
    draw = random.Random(5)
    texts = ["".join(draw.choices("ab'st1 .\n\t\r é中\u0085 　😀 ", k=draw.randint(0, 60))) for _ in range(3000)]
    texts += [None, "", " ", "<|endoftext|>", "word " * 50000, "x" * 20000, texts[0]]
    encoded = byte_bpe.encode_documents(spark.read.parquet(store(
        spark, [(i, t, None) for i, t in enumerate(texts)]) + "/documents.parquet"), RANKS, offsets=True)
    rows = {r.doc_id: r for r in byte_bpe.decode_documents(encoded, RANKS).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        ids = other.encode_ordinary(text or "")
        assert np.frombuffer(rows[i].ids, "<u4").tolist() == ids and rows[i].n_tokens == len(ids)
        assert bytes(rows[i].decoded) == (text or "").encode()
        assert np.frombuffer(rows[i].ends, "<u8").tolist() == np.cumsum([len(other.decode_single_token_bytes(t)) for t in ids]).tolist()


def test_byte_token_digests_and_split_characters(spark):
    rows = [(1, "Olá 😀 mundo", "pt"), (2, None, None)]
    found = {r.doc_id: r for r in queries.byte_tokens(spark, store(spark, rows)).collect()}
    tokenizer = byte_bpe.ByteTokenizer(RANKS)
    for i, text, _ in rows:
        ids, ends = tokenizer.encode(pa.array([text], pa.string()))
        assert tuple(found[i])[1:] == (ends[0], hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(),
                                       hashlib.sha256((text or "").encode()).hexdigest())
    ids = next(documents(*tokenizer.encode(pa.array(["😀"])))).tolist()
    tokens = byte_bpe.token_bytes(RANKS)
    assert len(ids) > 1  # the character is split over tokens, whose bytes are still kept apart
    assert b"".join(byte_bpe.decode([i], tokens) for i in ids) == byte_bpe.decode(ids, tokens) == "😀".encode()
    assert byte_bpe.decode_documents(spark.createDataFrame([(None,)], "ids binary"), RANKS).first().decoded is None
