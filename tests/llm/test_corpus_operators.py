"""The corpus operators against brute force, round trips and held-out accuracy.

All texts are made up for the tests.
"""

import hashlib
import os
import random
import re
import time
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from talentlake.llm import (exact_dedup, html_extraction, language_id, mixing, ngram_join, packing, quality_classifier,
                            quality_rules, sharding, token_files)
from talentlake.llm.batches import WordTokenizer, documents
from talentlake.session import fresh_folder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, bits string"  # with a clashing name
WORD = re.compile(r"[^\x20\x09-\x0D]+")
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def make_texts():
    draw = random.Random(1)
    words = ["".join(draw.choices("abcdeést", k=draw.randint(1, 7))) for _ in range(400)]
    texts = [" ".join(draw.choices(words, k=draw.randint(3, 300))) for _ in range(60)]
    for text in texts[:20]:  # near copies with one word changed, and copies in capitals
        changed = text.split(" ")
        changed[len(changed) // 2] = "other"
        texts += [" ".join(changed), text.upper().replace("É", "é")]
    texts += ["", None, " \t\n ", "one", "one two", "One two", "a b c " * 50, "x\ny\nx\n\n", "word " * 20000]
    return texts + texts[:3]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, [None, "en", "fr"][i % 3], [None, "b", "a", "a", "a"][i % 5], len(t or ""), "x")
            for i, t in enumerate(make_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def rows_by_id(df):
    return {r.doc_id: r for r in df.collect()}


def folded(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_exact_copies(docs):
    texts = {i: folded(t) for i, t in enumerate(make_texts())}
    found = rows_by_id(exact_dedup.copy_groups(docs))
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        same = [j for j, other in texts.items() if other == text]
        digest = hashlib.sha256(text.encode()).hexdigest()
        assert found[i][1:] == (max(same), len(same), i == max(same), digest)
    kept = exact_dedup.drop_copies(docs, bitmaps=1)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in found.items() if r.kept}


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80), (1, 60)])
def test_near_copies(docs, width, percent, monkeypatch):
    monkeypatch.setattr(ngram_join.tiles, "__defaults__", (2 * ngram_join.SET_COST,))  # blocks of two sets
    sets = {}
    for i, text in enumerate(make_texts()):
        words = WORD.findall(folded(text))
        sets[i] = {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    group = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    found = rows_by_id(ngram_join.near_duplicates(docs, width, percent))
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == {i: (len(sets[i]), group[i]) for i in sets}


def test_quality_statistics(docs):
    found = rows_by_id(quality_rules.text_statistics(docs))
    for i, text in enumerate(make_texts()):
        words = WORD.findall(text or "")
        windows = list(zip(words, words[1:], words[2:]))
        counts = {w: windows.count(w) for w in set(windows)} if len(words) < 1000 else {w: 2 for w in windows}
        repeated = {k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(3)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        assert (found[i].n_words, found[i].word_chars, found[i].n_dup_lines, found[i].n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))


def test_cutoffs_are_certified(spark):
    draw = random.Random(2)
    rows = [(i, " ".join("word%d" % draw.randint(0, 9999) + ("##" if i % 4 == 0 else "") for _ in range(60)), "en", int(i % 4 > 0))
            for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    verdicts = quality_rules.judge(docs.drop("quality"), docs.select("doc_id", "quality"))
    assert {(r.doc_id % 4 > 0) == r.kept for r in verdicts.collect()} == {True}
    # Too few good documents to certify anything: no rule rejects.
    few = docs.where("doc_id < 100")
    assert quality_rules.judge(few.drop("quality"), few.select("doc_id", "quality")).where("not kept").count() == 0
    tail = spark.range(1).select(quality_rules.binomial_tail(F.lit(10).cast("long"), F.lit(3).cast("long"), 0.5).alias("p"))
    assert tail.first().p == pytest.approx(176 / 1024)


def test_few_labels_certify_the_rules_together(spark):
    draw = random.Random(8)
    rows = []
    for lang, size in {"aa": 200, "bb": 200, "cc": 200, "dd": 500}.items():
        for i in range(size):
            words = ["word%d" % draw.randint(0, 9999) for _ in range(60)]
            if i % 5 == 0:  # poor: a symbol for every third word
                words[::3] = [w + "#" for w in words[::3]]
            elif lang == "dd" and i % 5 == 1:  # good, but in capitals
                words = [w.upper() for w in words]
            rows.append((len(rows), " ".join(words), lang, int(i % 5 > 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    verdicts = quality_rules.judge(docs.drop("quality"), docs.select("doc_id", "quality"))
    assert {r.doc_id for r in verdicts.where("kept").collect()} == {r[0] for r in rows if r[3]}


def test_jump_shards_move_only_to_the_new_one(spark):
    keys = spark.range(20000).select("id", *[sharding.jump_shard(F.col("id"), n).alias(f"s{n}") for n in (1, 7, 8)])
    rows = keys.collect()
    assert all(r.s1 == 0 and (r.s8 == r.s7 or r.s8 == 7) for r in rows)
    assert sum(r.s8 == 7 for r in rows) == pytest.approx(2500, rel=0.1)
    slots = sharding.number_slots(keys, "s8", "id", buckets=16).select("s8", "slot").collect()
    for shard in range(8):
        own = sorted(r.slot for r in slots if r.s8 == shard)
        assert own == list(range(len(own)))


def test_mix_comes_near_its_targets(docs):
    assert mixing.share_targets([100, 100, 0], [3, 1, 5], 150, 1) == [100, 50, 0]
    mixed = mixing.mix(docs, (3, 1, 2), share=1.5).collect()
    assert len(mixed) == docs.count() and all(0 <= r.copies <= 2 for r in mixed)
    for size, target in {(r.source_size, r.target) for r in mixed}:
        own = [r for r in mixed if r.source_size == size]
        assert abs(sum(r["size"] * r.copies for r in own) - target) <= max(r["size"] for r in own)
    taken = mixing.mixed_documents(docs, (3, 1, 2), share=1.5)
    assert taken.columns == docs.columns and taken.count() == sum(r.copies for r in mixed)


def test_tokenizer_helper_equals_the_tokenizer():
    draw = random.Random(3)
    texts = ["".join(draw.choices("aZé',.!?#* \t\ń  5ß<|>中", k=40)) for _ in range(2000)] + make_texts()[:-4]
    tokenizer = WordTokenizer(TOKENIZER)
    ids, ends = tokenizer.encode(pa.array(texts, pa.string()), end_id=7)
    for text, own in zip(texts, documents(ids, ends)):
        assert own.tolist() == tokenizer.tokenizer.encode(text or "", add_special_tokens=False).ids + [7]


def test_packed_pieces_rebuild_every_document(spark, docs):
    pieces = packing.pack_documents(docs, TOKENIZER, capacity=64)
    rows = pieces.collect()
    tokenizer = WordTokenizer(TOKENIZER)
    for i, text in enumerate(make_texts()):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        expected = tokenizer.encode(pa.array([text], pa.string()), 1)[0]
        assert b"".join(r.ids for r in own) == expected.astype("<u4").tobytes()
    for sequence in {r.sequence_id for r in rows}:
        offset = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == offset
            offset += r.length
        assert offset <= 64
    assert {len(r.ids) for r in packing.assemble_sequences(pieces, capacity=64).collect()} == {256}


def test_token_files_round_trip(spark, docs):
    path = fresh_folder(spark, "tokens")
    token_files.write_token_files(docs, path, TOKENIZER)
    read = rows_by_id(token_files.read_token_files(spark, path))
    tokenizer, start = WordTokenizer(TOKENIZER), 0
    for i, text in enumerate(make_texts()):
        ids = tokenizer.encode(pa.array([text], pa.string()), 2)[0].astype("<u4").tobytes()
        assert (read[i].start, zlib.crc32(read[i].ids)) == (start, zlib.crc32(ids))
        start += len(ids) // 4
    some = rows_by_id(token_files.read_token_files(spark, path, doc_ids=[3, 106]))
    assert some == {i: read[i] for i in (3, 106)}


def test_language_model_on_unseen_texts(spark):
    draw = random.Random(4)
    letters = {"aa": "abcdef", "bb": "defghi"}
    rows = [(i, " ".join("".join(draw.choices(letters[x], k=5)) for _ in range(30)), x if i % 2 else None)
            for i in range(400) for x in [("aa", "bb")[i % 3 == 0]]]
    docs = spark.createDataFrame([*rows, (400, None, "aa"), (401, "12 + 3", "bb")], "doc_id long, text string, lang string")
    found = rows_by_id(language_id.identify(docs, language_id.train(docs, F.col("lang"))))
    assert np.mean([found[i].lang_pred == ("aa", "bb")[i % 3 == 0] for i in range(0, 400, 2)]) > 0.95
    assert found[400][1:] == found[401][1:] == ("und", 0.0)
    unlabelled = language_id.train(docs.where("lang is null"), F.col("lang"))
    assert {r.lang_pred for r in language_id.identify(docs, unlabelled).collect()} == {"und"}


def test_every_language_is_trained_on(spark):
    draw = random.Random(7)
    letters = {"aa": "abcdef", "bb": "defghi", "cc": "ghijkl", "dd": "jklmno", "ee": "mnopqr"}
    rows = [(i, " ".join("".join(draw.choices(letters[x], k=5)) for _ in range(30)), x)
            for i, x in enumerate([*letters] * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(docs, F.when(F.col("doc_id") < 150, F.col("lang")))
    found = language_id.identify(docs.where("doc_id >= 150"), model).join(docs, "doc_id").collect()
    for language in letters:
        assert np.mean([r.lang_pred == language for r in found if r.lang == language]) > 0.9


def test_document_frequencies_count_all_labelled_texts(spark, docs, monkeypatch):
    monkeypatch.setattr(language_id, "fit", lambda rows, labels, idf=None: (len(rows), idf))
    sampled, idf = language_id.train(docs, F.col("lang"), most_per_language=5)
    labelled = pa.array([t for i, t in enumerate(make_texts()) if i % 3], pa.string())
    found = [set(f.tolist()) for f in language_id.ngram_features(labelled, language_id.letter_table()) if len(f)]
    frequency = np.zeros(language_id.FEATURES)
    for features in found:
        frequency[list(features)] += 1
    assert sampled <= 10 < len(found)
    assert idf == pytest.approx(np.log((1 + len(found)) / (1 + frequency)) + 1)


def test_quality_classifier_on_unseen_documents(spark, docs):
    draw = random.Random(5)
    rows = [(i, " ".join("word%d" % draw.randint(0, 99) + ("***" if i % 3 == 0 else "") for _ in range(30)), "en", "s", 99)
            for i in range(600)]
    made = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    labels = made.where("doc_id < 200").select("doc_id", (F.col("doc_id") % 3 > 0).cast("int").alias("quality"))
    scores = quality_classifier.score(made, quality_classifier.train(made, labels)).collect()
    assert np.mean([(r.score > 0.5) == (r.doc_id % 3 > 0) for r in scores]) > 0.98
    nothing = quality_classifier.train(docs, labels.limit(0))
    assert {r.score for r in quality_classifier.score(docs, nothing).collect()} == {None}


def test_main_text_of_pages(spark):
    page = """<title>T</title><header><a href=/>Home</a></header><nav><li>Menu</nav><div class="cookie-notice">Cookies</div>
        <article><h1>A &amp; B</h1><p>First <b>bold</b>
        text.<div class=ad>Buy</div><p>Second.</article><div class="comments"><p>Nice one, I liked it</div><footer>(c)</footer>"""
    pages = spark.createDataFrame([(1, "u", page), (2, "u", None), (3, "u", "<nav>Menu</nav>")], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in html_extraction.extract_text(pages).collect()}
    assert found == {1: "A & B\nFirst bold text.\nSecond.", 2: "", 3: ""}


@pytest.mark.parametrize("hidden", [
    '<svg class="icon"/>', "<math/>", "<button>", "<select>", '<object data="x">', "<svg><svg></svg><title/>Icon</svg>",
    "<button><button>Buy</button>", "<script>'<svg>'</script>", "<template><svg></template>"])
def test_text_after_hidden_elements_stays(hidden):
    page = f"<article><p>First.</p>{hidden}<p>Second.</p><svg><text>Icon</text></svg><p>Third.</p></article>"
    assert html_extraction.main_text(page) == "First.\nSecond.\nThird."
    assert html_extraction.main_text("<article><p>First.</p><script>let x = '<p>Second.</p>'") == "First."


@pytest.mark.parametrize("around", [
    '<body class="single-post no-sidebar">', '<div class="has-sidebar">', '<form id="page">',
    '<div id="comments-open"><form>'])
def test_names_around_an_article_do_not_drop_it(around):
    page = f"""{around}<nav>Menu</nav><article><p>First.</p><div class="comments"><article>Nice one</article></div>
        </article><aside><article>Read this too</article></aside>"""
    assert html_extraction.main_text(page) == "First."
    for start in ('<body class="no-sidebar"><div class="content">', '<main><div class="with-banner"><article>'):
        assert html_extraction.main_text(f"{start}<p>Text.</p>") == "Text."


@pytest.mark.parametrize("kept", [
    "<p>One short paragraph of seven words only.</p>",
    '<article><p>First.</p><section id="related-work"><p>Others did.</p></section></article>',
    '<article><div class="social-history"><p>In 1850.</p></div></article>'])
def test_short_pages_and_sections_of_an_article_stay(kept):
    texts = re.findall("<p>(.*?)</p>", kept)
    assert html_extraction.main_text(kept) == "\n".join(texts)
    clutter = "".join(f'<div class="{name}">No</div>' for name in ("comments", "ad top", "related-posts", "share-buttons"))
    assert html_extraction.main_text(f"<article>{kept}{clutter}</article>") == "\n".join(texts)


@pytest.mark.parametrize("piece", ["a <b ", "<div>x", "<a", "<!x", "<a title='", "</nav><div>", "<svg>", "<button>", "</script"])
def test_time_grows_with_the_length_of_a_page(piece):
    def seconds(count):
        start = time.process_time()
        html_extraction.main_text(piece * count)
        return time.process_time() - start

    assert seconds(40000) < 20 * seconds(5000) + 0.5  # 8 times as long; in square, 64 times the time


def test_pages_that_come_twice_or_not_at_all(spark):
    pages = spark.createDataFrame([(1, "u", "<p>Text.</p>")] * 2, "page_id long, url string, html string")
    assert [r.text for r in html_extraction.extract_text(pages).collect()] == ["Text."] * 2
    assert html_extraction.extract_text(pages.limit(0)).count() == 0


def test_sets_that_differ_in_one_shingle_share_a_key():
    # The hashes of one shingle begin with zeros.
    shingles = np.sort(ngram_join.mix(np.arange(1, 1001, dtype=np.uint64)))
    other = np.sort(np.append(shingles, np.uint64(12345)))
    keys = [ngram_join.candidate_keys(s, ngram_join.key_hashes(90)) for s in (shingles, other)]
    assert len(np.intersect1d(*keys)) > len(keys[0]) / 2


def test_least_cut_against_all_labellings():
    draw = random.Random(6)
    for _ in range(200):
        n = draw.randint(1, 7)
        scores = [draw.uniform(-3, 3) for _ in range(n)]
        edges = [(a, b, draw.uniform(0, 2)) for a, b in combinations(range(n), 2) if draw.random() < 0.6]

        def cost(labels):
            return sum(abs(s) for s, x in zip(scores, labels) if (s > 0) != x) + sum(
                c for a, b, c in edges if labels[a] != labels[b])

        best = min(cost([bool(k >> i & 1) for i in range(n)]) for k in range(1 << n))
        assert cost(html_extraction.least_cut(scores, edges)) == pytest.approx(best)


def test_pipeline_on_odd_and_empty_tables(spark, docs):
    root = fresh_folder(spark, "tables")
    docs.drop("bits").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, 1), (2, None)], "doc_id long, quality int").write.parquet(f"{root}/labels.parquet")
    assert corpus_pipeline.run(spark, root).count() > 0
    rows = docs.limit(0)
    for _name, stage in corpus_pipeline.STAGES:
        rows = stage(spark, rows, root)
        assert rows.count() == 0
