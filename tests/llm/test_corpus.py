"""The text operators against plain versions and exact round trips, on rows made up for the tests."""

from __future__ import annotations

import os
import random
import re
import struct
import tracemalloc
import zlib
from collections import defaultdict

import numpy as np
import pytest
import reference
from pyspark.sql import functions as F

from tapline.llm import (
    decontaminate, exact_dedup, html_text, near_dedup, packing, passages, personal_data, quality, sharding, token_counts,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, key string, digest string"
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def sample() -> dict[int, str | None]:
    """Texts with copies, near copies, shared passages, and odd ones."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randrange(2, 7))) for _ in range(400)]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    passage, base = text(50), text(120).split()
    docs = [text(rng.randrange(1, 150)) for _ in range(40)]
    docs += [docs[3]] * 9 + [f"{text(30)} {passage}\n{text(20)}" for _ in range(8)]
    for n in range(14):
        near = list(base)
        near[7 * n] = "changed"
        docs.append(" ".join(near).upper() if n % 3 else " ".join(near))
    docs += [None, "", " \n\t", "one", "one", "one two", "ONE two", text(6000), "x" * 70_000, passage + " " + passage]
    return dict(enumerate(docs))


@pytest.fixture(scope="module")
def docs(spark):
    """The sample with columns whose names an operator might use itself."""
    rows = [(d, t, None, "hot" if d % 3 else None, None, "x", None, "y") for d, t in sample().items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df) -> dict:
    rows = df.collect()
    out = {r[0]: tuple(r[1:]) for r in rows}
    assert len(out) == len(rows)
    return out


def test_exact_copies(docs, empty):
    assert by_id(exact_dedup.copy_groups(docs, keep="largest")) == reference.copies(sample())
    assert exact_dedup.copy_groups(empty).count() == 0
    twice = exact_dedup.copy_groups(docs.unionByName(docs)).filter("kept").count()
    kept = exact_dedup.drop_copies(docs.unionByName(docs))
    assert kept.columns == docs.columns and kept.count() == twice == len({t or "" for t in sample().values()})
    first = {}
    for doc, text in sample().items():
        first.setdefault(text or "", doc)
    assert {r.doc_id for r in kept.collect()} == set(first.values())


def test_repeated_passages(docs, empty):
    assert by_id(passages.remove_repeats(docs)) == reference.passages(sample(), 35)
    assert passages.remove_repeats(empty).count() == 0


@pytest.mark.parametrize("block", [near_dedup.BLOCK, 3])
def test_near_duplicates(docs, empty, block):
    """Groups larger than a block are found whole, too."""
    assert by_id(near_dedup.near_duplicates(docs, width=4, block=block)) == reference.near(sample(), 4)
    assert near_dedup.near_duplicates(empty).count() == 0


def test_packing_is_whole_and_gapless(docs, empty):
    from tokenizers import Tokenizer

    tokenizer, expected = Tokenizer.from_file(VOCABULARY), {}
    for doc, text in sample().items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, at in enumerate(range(0, len(ids), 4096)):
            cut = ids[at : at + 4096]
            expected[doc, piece] = (at, len(cut), zlib.crc32(struct.pack(f"<{len(cut)}I", *cut)))
    rows = packing.pack(docs, VOCABULARY).collect()
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == expected and len(rows) == len(expected)
    places = defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
    for own in places.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 4096
    assert packing.pack(empty, VOCABULARY).count() == 0


def test_plan_covers_every_piece_once():
    rng = random.Random(1)
    counts = {n: rng.randrange(1, 9) for n in rng.sample(range(1, 101), 60)}
    plan, filled, placed = packing.plan_slots(counts, 100), defaultdict(list), defaultdict(list)
    for row in plan.itertuples():
        for rank in range(row.rank_from, row.rank_to):
            step = rank - row.rank_from
            placed[row.length].append(rank)
            filled[row.sequence + step // row.per].append((row.offset + step % row.per * row.length, row.length))
    assert {n: sorted(r) for n, r in placed.items()} == {n: list(range(c)) for n, c in counts.items()}
    for own in filled.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))] and sum(n for _, n in own) <= 100
    assert len(filled) <= 1.1 * sum(n * c for n, c in counts.items()) / 100 + 1


def test_shards_have_equal_counts_and_mixtures(docs, empty):
    rows = sharding.mixed_shards(docs.select("doc_id", "source"), 4).collect()
    shards = defaultdict(list)
    for r in rows:
        shards[r.shard].append(r)
    sizes = [len(s) for s in shards.values()]
    assert sorted(shards) == [0, 1, 2, 3] and max(sizes) - min(sizes) <= 1 and sum(sizes) == len(sample())
    hot = [sum(r.source == "hot" for r in s) for s in shards.values()]
    assert max(hot) - min(hot) <= 2
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in shards.values())
    assert sharding.mixed_shards(empty.select("doc_id", "source"), 4).count() == 0


def test_small_sources_spread_over_all_shards(spark):
    """Half of the rows come from one source, each of the others has one of its own."""
    rows = spark.range(4000).selectExpr("id as doc_id", "if(id % 2 = 0, 'big', string(id)) as source")
    big = sharding.mixed_shards(rows, 8).groupBy("shard").agg(F.count("*"), F.count_if(F.col("source") == "big")).collect()
    assert len(big) == 8 and all(n == 500 and 200 <= own <= 300 for _, n, own in big)


def test_token_counts_match_the_library(docs, empty):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(VOCABULARY)
    count = lambda t: len(tokenizer.encode(t, add_special_tokens=False).ids)
    got = by_id(token_counts.count_tokens(docs, VOCABULARY))
    assert got == {d: (len((t or "").encode()), count(t or ""), count(t or "") > 2048) for d, t in sample().items()}
    counter, rng = token_counts.token_counter(VOCABULARY), random.Random(3)
    odd = [f"ab{chr(c)}cd {chr(c)} X{chr(c)}" for c in range(1, 0x600)] + ["it's <|endoftext|>x we'll", "ΟΔΟΣ İ", "日本語 🙂🙂"]
    odd += ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz'", k=rng.randrange(1, 25))) for _ in range(500)]
    assert [counter.count(t, chunk=5) for t in odd] == [count(t) for t in odd]
    assert token_counts.count_tokens(empty, VOCABULARY).count() == 0


def test_personal_data_matches_patterns(spark, empty):
    """Random strings of address and number parts, all made up."""
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    }
    digits = lambda s: re.sub("[^0-9]", "", s)
    right = {
        "email": lambda s: True, "ip": lambda s: all(int(p) <= 255 for p in s.split(".")),
        "card": lambda s: 13 <= len(digits(s)) <= 19 and personal_data.luhn(digits(s)), "phone": lambda s: 9 <= len(digits(s)) <= 15,
    }
    rng = random.Random(2)
    parts = ["@", ".", "-", " ", "a", "+", "1", "12", "255", "4111111111111111", "é", "x.y", "(", ")", "0", "192.168.0.1", "%"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randrange(1, 14)))
        found = personal_data.find_spans(text)
        assert {k: found[k] for k in patterns} == {k: [m.span() for m in re.finditer(p, text) if right[k](m[0])] for k, p in patterns.items()}, text
    text = 'see https://a.example/x?y=1 and token = "24be64439e3e49cf"'
    rows = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    assert [(r.n_url, r.n_account, r.spans) for r in personal_data.find_personal_data(rows).orderBy("doc_id").collect()] == [(1, 1, "url:4:27,account:41:57"), (0, 0, "")]
    assert personal_data.find_personal_data(empty).count() == 0


@pytest.mark.parametrize("text, account", [
    ("IBAN DE89 3704 0044 0532 0130 00 and more", "DE89 3704 0044 0532 0130 00"),
    ("Iban: ES91 2100 0418 4502 0005 1332 with a note", "ES91 2100 0418 4502 0005 1332"),
    ("account no. GB29 NWBK 6016 1331 9268 19.", "GB29 NWBK 6016 1331 9268 19"),
    ("iban DE89370400440532013000", "DE89370400440532013000"),
    ("IBAN DE88 3704 0044 0532 0130 00", None),
    ("IBAN DE89 3704  0044 0532 0130 00", None),
    ("IBAN DE89 3704", None),
    ("my account number 12345678", "12345678"),
    ("Account Number: 12345678", "12345678"),
    ("account_number=12345678", "12345678"),
    ("passport no. 12345678", "12345678"),
    ("PASSPORT NO.12345678", "12345678"),
    ("the password is 'hunter2hunter2'", "hunter2hunter2"),
    ("account No12345678", "No12345678"),
    ("account number nothing", None),
])
def test_announced_identifiers(text, account):
    """All numbers are made up for the test or printed as examples in the standard."""
    assert [text[a:b] for a, b in personal_data.find_spans(text)["account"]] == ([account] if account else [])


def test_benchmark_items_are_found_with_edits(spark, empty):
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(900)]
    text = lambda n: rng.choices(vocabulary, k=n)
    items = {n: text(rng.randrange(12, 60)) for n in range(40)}
    rows = []
    for n, item in items.items():
        edited = list(item)
        for _ in range(len(item) // 10):
            edited[rng.randrange(len(edited))] = rng.choice(vocabulary)
        rows += [(n, " ".join([*text(30), *item, *text(9)]).upper()), (100 + n, "\n".join([*text(5), *edited])), (200 + n, " ".join(text(90)))]
    docs = spark.createDataFrame([*rows, (300, None), (301, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame([*((n, " ".join(i)) for n, i in items.items()), (900, None), (901, "too short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.edits for r in decontaminate.find_items(docs, benchmark, per_pass=15).collect()}
    assert {k for k in found if found[k] == 0} >= {(n, n) for n in items}
    assert set(found) == {(n, n) for n in items} | {(100 + n, n) for n in items}
    assert {r.doc_id for r in decontaminate.drop_documents_with_items(docs, benchmark).collect()} == {200 + n for n in items} | {300, 301}
    assert decontaminate.find_items(empty, benchmark).count() == 0
    assert decontaminate.find_items(docs, benchmark.limit(0)).count() == 0


def test_short_benchmark_items_are_found_word_for_word(spark, scratch):
    import corpus_pipeline

    texts = {1: "So What is\nthe capital of France? Paris", 2: "what is the capital", 3: "of France? Paris Paris", 4: "Parisian", 5: None}
    items = {10: "What is the capital of France?", 11: "paris", 12: "Paris", 13: " ", 14: None, 15: "is the capital of", 16: "a b c d e f g"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").coalesce(1)
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    expected = {(1, 10, 0, 1, 7), (1, 11, 0, 7, 8), (1, 12, 0, 7, 8), (1, 15, 0, 2, 6), (3, 11, 0, 2, 3), (3, 12, 0, 2, 3)}
    for per_pass in (2, 100):
        found = [tuple(r) for r in decontaminate.find_items(docs, benchmark, per_pass=per_pass).collect()]
        assert set(found) == expected and len(found) == len(expected)
    assert {r.doc_id for r in decontaminate.drop_documents_with_items(docs, benchmark).collect()} == {2, 4, 5}
    benchmark.write.parquet(f"{scratch}/benchmark.parquet")
    assert {r.doc_id for r in corpus_pipeline.drop_leaks(spark, docs, scratch).collect()} == {2, 3, 4, 5}


def test_quality_on_held_out_documents(spark, sf001, empty):
    documents, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    train = labels.filter("doc_id % 3 > 0")
    scored = quality.quality_scores(documents, train)
    assert scored.count() == documents.count() and scored.filter("score between 0 and 1").count() == documents.count()
    held = scored.join(labels.filter("doc_id % 3 = 0"), "doc_id").select("predicted", "quality").toPandas()
    assert (held.predicted == held.quality).mean() > 0.95
    assert quality.keep_good(documents, train).count() == scored.filter("predicted = 1").count()
    assert quality.quality_scores(empty, labels).count() == 0
    assert np.isfinite(quality.statistics(__import__("pyarrow").array([None, "", "\n\n", "a"]))).all()


def test_copies_are_dropped_in_one_pass_over_the_texts(spark):
    passed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            passed.add(batch.num_rows)
            yield batch

    docs = spark.createDataFrame([(n, f"text {n % 40}") for n in range(100)], "doc_id long, text string").mapInArrow(
        counted, "doc_id long, text string")
    assert sorted(r.doc_id for r in exact_dedup.drop_copies(docs).collect()) == list(range(40))
    assert passed.value == 100


def test_only_the_rows_to_learn_from_are_measured_before_scoring(spark, monkeypatch):
    docs = spark.createDataFrame([(n, "Some words. " * (n + 1) if n % 2 else "# 1 " * n) for n in range(60)], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 2 as int) as quality").filter("doc_id < 50")
    expected = {r.doc_id for r in quality.quality_scores(docs, labels, max_rows=30).filter("predicted = 1").collect()}
    measured, measure = [], quality.measure
    monkeypatch.setattr(quality, "measure", lambda rows: measured.append(rows.count()) or measure(rows))
    assert {r.doc_id for r in quality.keep_good(docs, labels, max_rows=30).collect()} == expected
    assert measured == [30]


def test_page_layout(spark):
    page = (
        "<title>no</title><h1>Hi &amp; bye</h1><p>one<p>two <b>bold</b><br>three<ul><li>a<li>b<ul><li>c</ul></ul><ol start=3><li>x<li>y</ol>"
        "<table><tr><th>Name<th>N<tr><td>long name<td>5</table><div hidden>no</div><script>no</script>5 < 6")
    shown = "Hi & bye\n\none\n\ntwo bold\nthree\n\n- a\n- b\n  - c\n\n3. x\n4. y\n\nName       N\nlong name  5\n\n5 < 6"
    deep = "<div>" * 5000 + "deep"
    rows = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, deep)], "page_id long, html string")
    assert {r.page_id: r.text for r in html_text.extract_text(rows).collect()} == {1: shown, 2: None, 3: "", 4: "deep"}


@pytest.mark.parametrize("page, shown", [
    ("<title>no</title><p>seen", "seen"),
    ("<html><head><meta charset=utf-8><title>no</title><div>seen</div>", "seen"),
    ("<head><title>no</title><style>no</style>\n seen <b>too</b>", "seen too"),
    ("<head><html><script>no</script><p>seen</p></head>too", "seen\n\ntoo"),
    ("<table><tbody><td>a<td>b<tr><td>long<td>d</table>", "a     b\nlong  d"),
    ("<table><td>a<td>b</table>", "a  b"),
    ("<table><tbody><form><tr><td>a<td>b</form><tr><td>c</table>", "a  b\nc"),
    ("<table><tr><form><td>a<td>b</form></table>", "a  b"),
    ("<table><tbody>loose<tr><td>a</tbody><tfoot><div>end</div><tr><td>b</table>", "loose\nend\na\nb"),
    ("<table><colgroup><col><tr><td>a<td>b</table>", "a  b"),
    ("<table><caption>top<tr><td>a<td>b</table>", "top\na  b"),
    ("<table><tr><td>a<template><tr><td>no</template><td>b<tbody hidden><tr><td>no</table>", "a  b"),
    ("<table><tr><td>a<table><td>x<td>y</table><td>b</table>", "a x  y  b"),
])
def test_left_out_tags_lose_no_text(page, shown):
    assert html_text.render(page) == shown


def test_pipeline_keeps_clean_documents(spark, sf001):
    import corpus_pipeline

    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    benchmark = spark.read.parquet(f"{sf001}/benchmark.parquet")
    leaks = {r.doc_id for r in decontaminate.find_items(documents, benchmark).collect()}
    packed = {r.doc_id for r in corpus_pipeline.run(spark, sf001).select("doc_id").distinct().collect()}
    good = {r.doc_id for r in quality.quality_scores(documents, spark.read.parquet(f"{sf001}/labels.parquet")).filter("predicted = 1").collect()}
    single = {r.doc_id for r in near_dedup.near_duplicates(documents).groupBy("component_id").agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id")).filter("n = 1").collect()}
    assert packed <= good - leaks and packed >= (good & single) - leaks


def test_broken_markup_is_text():
    assert html_text.render("a<![foo[b>c") == "ac"
    assert html_text.render("<p>x</p>1 &lt; 2 <b") == "x\n\n1 < 2 <b"
    assert html_text.render("x<!-- a > b") == "x"
    unclosed = "<a " * 20_000  # takes minutes when each is sought to the end of the page
    assert html_text.render(unclosed).count("<a") == 20_000


@pytest.mark.parametrize("page, shown", [
    ("a<script>no</script><div hidden>no<div>no</div>no</div>b", "ab"),
    ("a<p hidden>no<p>b", "a\n\nb"),
    ("<ul hidden><li>no<li>no</ul>b", "b"),
    ("a<span style='display: none'>no<br>no</span> b", "a b"),
])
def test_what_is_hidden_stays_hidden_at_any_depth(page, shown):
    assert html_text.render("<div>" * 300 + page) == shown


def test_comparing_a_group_of_texts_takes_a_small_multiple_of_their_size():
    # Word sequences made up for this test: those with the same remainder by 7 are equal.
    texts = np.array([" ".join(f"w{i % 7}x{n}" for n in range(2000)) for i in range(1000)], dtype=object)
    tracemalloc.start()
    try:
        like = near_dedup._SetJudge(texts, 5, 80).like(0, np.arange(1, 1000))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert np.array_equal(like, np.arange(1, 1000) % 7 == 0)
    assert peak < 8 * sum(map(len, texts))
