"""The whole text pipeline and the odd rows that its stages must bear."""

from __future__ import annotations

import os
import random

import numpy as np

import corpus_pipeline
from reelhouse.llm import bytepair, decontamination, tables


def test_repeated_rows_and_clashing_columns(spark):
    # The password is made up for the test.
    rows = [(1, "my password: hunter2hunter2", "s", "a", 7), (2, "other text", "s", "b", 8), (2, "other text", "s", "b", 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, found string, _own int")
    masked = corpus_pipeline.mask_secrets(spark, docs, "")
    assert masked.columns == docs.columns
    assert sorted(map(tuple, masked.collect())) == [(1, "my [secret]", "s", "a", 7), *rows[1:]]
    assert sorted(map(tuple, corpus_pipeline.drop_near_duplicates(spark, docs, "").collect())) == rows[:2]


def rows_shuffled(df):
    """How many rows the plan of ``df`` sends through shuffles, with adaptive plans off."""
    df.collect()
    nodes, total = [df._jdf.queryExecution().executedPlan()], 0
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            total += node.metrics().apply("shuffleRecordsWritten").value()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return total


def test_documents_that_stay_as_they_are_are_not_shuffled(spark, scratch):
    # Made-up texts: one near copy, one copied benchmark item and a made-up password.
    texts = [" ".join(f"w{i * 7919 + k}" for k in range(40)) for i in range(500)]
    texts += [texts[0], f"{texts[1]} the item has these words in just this order and no other", "my password: hunter2hunter2"]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    items = [(1, "the item has these words in just this order and no other")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        for stage, left in ((corpus_pipeline.drop_near_duplicates, 502), (corpus_pipeline.drop_benchmark_leaks, 502),
                            (corpus_pipeline.mask_secrets, 503)):
            out = stage(spark, docs, scratch)
            assert rows_shuffled(out) < 50, stage.__name__
            assert out.count() == left
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_rows_without_some_keys(spark):
    rows = spark.createDataFrame([(i, "a", i) for i in range(3000)] + [(None, "b", 1), (5000, "c", 2), (5000, "c", 2)],
                                 "doc_id long, word string, bits int")
    dropped = spark.range(0, 4000, 2).withColumnRenamed("id", "doc_id")
    got = tables.without(rows, dropped, "doc_id")
    assert got.columns == rows.columns
    want = rows.join(dropped, "doc_id", "left_anti")
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    assert tables.without(rows, dropped.where("false"), "doc_id").count() == rows.count()


def test_items_of_a_word_or_two_convict_no_document(spark):
    docs = spark.createDataFrame([(1, "Yes. Paris is nice in spring")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "Yes."), (2, "Paris"), (3, "Paris is nice in spring"), (4, None)], "item_id long, text string")
    assert [r.item_id for r in decontamination.contaminated(docs, items).collect()] == [3]
    assert sorted(map(tuple, decontamination.too_short_items(items).collect())) == [(1, 1), (2, 1), (4, 0)]


def test_pipeline_from_documents_to_tokens(spark, scratch):
    rnd = random.Random(4)

    def text(kind, size=120):
        return " ".join(f"{kind}{rnd.randrange(800) * 7919}" for _ in range(size))

    # Made-up documents: good ones, bad ones, a near copy, a copied benchmark item and a made-up password.
    good, bad = [text("g") for _ in range(60)], [text("b") for _ in range(60)]
    item = text("g", 30)
    more = [good[0] + " end", f"{good[1][:200]} {item} {good[2][-200:]}", f"{text('g')} password=hunter2hunter2"]
    docs = [(i, t, "en", f"s{i}", len(t)) for i, t in enumerate(good + bad + more)]
    inputs = {
        "documents": (docs, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([(i, int(i < 60), 0) for i in range(120)], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, item)], "item_id long, text string")}
    for name, (rows, schema) in inputs.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    tokens = {r.doc_id: r.ids for r in corpus_pipeline.run(spark, scratch).select("doc_id", "ids").collect()}
    assert set(tokens) == {*range(60), 122}
    codec = bytepair.codec(bytepair.rank_file())
    assert codec.decode(np.array(tokens[5], "<u4").tobytes()).decode() == good[5]
    assert codec.decode(np.array(tokens[122], "<u4").tobytes()).decode().endswith(" [secret]")
