"""The corpus pipeline over the given documents."""

from __future__ import annotations

import corpus_pipeline


def test_each_stage_takes_effect(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    start = docs.count()
    sizes = []
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.staged(stage(spark, docs, mid_dir), "stage")
        sizes.append(docs.count())
        if stage is not corpus_pipeline.encode:
            assert docs.columns == list(corpus_pipeline.COLUMNS)
    assert start > sizes[0] > sizes[1] >= sizes[2] > 0.5 * start
    assert docs.where("size(pieces) > 0").count() > 0.9 * docs.count()


def test_a_document_delivered_twice_stays_once(spark, mid_dir):
    # Made-up texts: repeated ids, texts without an id, and texts without words.
    text = lambda name: " ".join(f"{name}{i}" for i in range(120))
    given = [(1, text("a"))] * 2 + [(None, text("b"))] * 3 + [(2, text("c")), (2, text("d")), (3, text("d")), (None, text("d"))] + [(4, "")] * 2 + [(5, "")]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in given], "doc_id long, text string, lang string, source string, n_chars long").repartition(3)
    kept = corpus_pipeline.staged(corpus_pipeline.drop_near_duplicates(spark, docs, mid_dir), "kept")
    wanted = [(0, text("b")), (1, text("a")), (2, text("c")), (2, text("d")), (4, ""), (5, "")]
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == wanted
    cut = corpus_pipeline.cut_repeated_passages(spark, kept, mid_dir)
    assert sorted((r.doc_id or 0, r.text) for r in cut.collect()) == wanted


def test_passages_of_more_than_fifty_words_are_cut(spark, mid_dir):
    # Made-up texts that share runs of 51 short, 51 long and 50 long words.
    text = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    short = " ".join(chr(97 + i * i % 23) for i in range(51))
    shared = [short, text("w", 51), text("averylongword", 50)]
    given = [f"{text(f'x{i}y', 30)} {passage} {text(f'z{i}y', 30)}" for i, passage in enumerate(shared * 2)] + [f" {short}\n"]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in enumerate(given)], "doc_id long, text string, lang string, source string, n_chars long")
    found = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, docs.repartition(3), mid_dir).collect()}
    assert found == {i: t if i % 3 == 2 else t.replace(shared[i % 3], "") for i, t in enumerate(given[:6])}
