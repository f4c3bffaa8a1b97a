"""Edited benchmark items by length, cells over several columns, and columns with clashing names; rows are made up."""

from __future__ import annotations

import random

import pytest

from tapline.llm import decontaminate, exact_dedup, html_text, sharding


def test_items_with_a_fifth_of_their_words_edited_are_found(spark):
    rng = random.Random(8)
    word = lambda: f"w{rng.randrange(5000)}"
    docs, items = [], []
    for size in (8, 10, 12, 15, 19, 20, 30):
        for _ in range(100):
            item = [word() for _ in range(size)]
            edited = list(item)
            for _ in range(size // 5):
                at = rng.randrange(len(edited))
                edited[at : at + rng.randrange(2)] = [word()] * rng.randrange(2)  # replaces, inserts, leaves out or does nothing
            items.append((len(items), " ".join(item)))
            docs.append((len(docs), " ".join([*(word() for _ in range(20)), *edited, *(word() for _ in range(20))])))
    found = decontaminate.find_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    right = {r.doc_id for r in found.collect() if r.doc_id == r.item_id}
    assert all(len(right & set(range(n, n + 100))) >= 95 for n in range(0, len(items), 100))


@pytest.mark.parametrize("rows, shown", [
    ("<tr><th colspan=2>Name and place<th>Age<tr><td>Ann<td>Rome<td>30", "Name and place  Age\nAnn  Rome       30"),
    ("<tr><td rowspan=2>Bob<td>Oslo<td>4<tr><td>Bonn<td>5<tr><td>Al<td>Bern<td>6", "Bob  Oslo  4\n     Bonn  5\nAl   Bern  6"),
    ("<tr><td rowspan=0>a<td>b<tr><td>c<tr><td>d", "a  b\n   c\n   d"),
    ("<tr><td colspan=900>a<td>b<tr><td colspan=x>c", "a  b\nc"),
    ("<tr><td rowspan=2 colspan=2>a<td>b<tr><td>c<td colspan=0>d", "a  b\n   c  d"),
])
def test_cells_over_several_columns_and_rows(rows, shown):
    assert html_text.render(f"<table>{rows}</table>") == shown


def test_columns_of_any_name_are_kept(spark):
    names = ["_digest", "_head", "rank", "total", "_row", "_source", "__head"]
    rows = [(n, "same" if n % 2 else f"text {n}", "s", *(f"{c}{n}" for c in names)) for n in range(12)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", *names])
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [r for r in rows if r[0] % 2 == 0 or r[0] == 1]
    dealt = sharding.mixed_shards(docs.withColumnRenamed("total", "Slot"), 3)
    assert dealt.columns == [*(c for c in docs.columns if c != "total"), "shard", "slot"]
    assert sorted(tuple(r)[:5] for r in dealt.select("doc_id", "text", "rank", "_row", "_source").collect()) == sorted((r[0], r[1], r[5], r[7], r[8]) for r in rows)
    with pytest.raises(ValueError, match="column text already"):
        html_text.extract_text(docs.withColumnRenamed("source", "html"))
