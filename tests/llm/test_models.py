"""Statistics, scores and encodings against plain versions; learnt parts by held-out accuracy."""

from __future__ import annotations

import functools
import math
import os
import re
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import Window
from pyspark.sql import functions as F

from cabflow.llm import queries
from cabflow.llm.language import identify_language, language_profiles
from cabflow.llm.mixing import mix_sources, mixed_documents, targets
from cabflow.llm.pieces import decode_pieces, encode_pieces
from cabflow.llm.quality import STATISTICS, assess_quality, learn_quality, rule_statistics
from cabflow.llm.suffix_tree import DEPTH, score_texts, score_words, short_contexts
from cabflow.llm.token_count import count_tokens
from cabflow.llm.toxicity import learn_grammar, score_toxicity
from cabflow.llm.vocabulary import MODEL_FILE, read_vocabulary

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = [None, "", " \n \n", "a\nb c\na\n a\n\na", "x y z x y z x y z", "é#é ABC! 😀 漢字", "the cab waits. " * 40, "  two  blanks ", "a\0b", "▁"]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)] * 2, "doc_id long, text string, score string").repartition(3)


def plain_statistics(text: str) -> tuple[int, ...]:
    words = WORD.findall(text)
    runs = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
    seen, again = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            again += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), again, len(covered)


def test_rule_statistics(odd):
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    for r in rule_statistics(odd).collect():
        assert tuple(r[n] for n in names) == plain_statistics(TEXTS[r.doc_id] or ""), r.doc_id


def test_quality_without_labels_keeps_what_passes_the_rules(odd):
    labels = odd.sparkSession.createDataFrame([], "doc_id long, quality int")
    assert all(r.kept != r.base_failed for r in assess_quality(odd, labels).collect())


def test_quality_learns_from_every_labelled_row(spark):
    # Made-up statistics: the few bad documents, all symbols, have the largest hashes.
    ids = spark.range(21000).withColumn("bad", F.row_number().over(Window.orderBy(F.xxhash64("id"))) > 20500)
    usual = {name: F.lit(100) + F.col("id") % 7 for name in STATISTICS}
    rows = ids.select(F.col("id").alias("doc_id"), "bad", *[c.alias(name) for name, c in usual.items()])
    rows = rows.withColumn("n_symbols", F.when(F.col("bad"), 2000 + F.col("doc_id") % 997).otherwise(F.col("n_symbols"))).persist()
    forest = learn_quality(rows.drop("bad"), rows.select("doc_id", (~F.col("bad")).cast("int").alias("quality")))
    assert forest.longest > 0


def test_quality_spares_good_documents(spark, mid_dir):
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet")
    found = dict(queries.quality(spark, mid_dir).where("not base_failed").join(labels, "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect())
    assert found[1] > 0.95 and found[0] < found[1]


def test_word_scores(odd):
    words = lambda t: WORD.findall("".join(c.lower() if c.isascii() else c for c in t or "")) + [None]
    training = odd.where("doc_id % 2 = 0")
    counts = Counter(w for i, t in enumerate(TEXTS) if i % 2 == 0 for w in words(t) * 2)
    total = sum(counts.values())
    for r in score_words(odd, training).collect():
        mine = words(TEXTS[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(mine), sum(w in counts for w in mine), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in mine))


def test_suffix_tree_is_a_distribution_and_learns(spark, odd, mid_dir):
    documents = spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "text")
    cost, _ = short_contexts(documents.where("doc_id % 5 <> 0"))
    assert abs((10.0 ** cost.astype(float)).sum(axis=1) - 1).max() < 1e-4
    score = lambda learnt: score_texts(documents, F.expr(learnt)).where("doc_id % 5 = 0").agg(F.sum("score")).first()[0]
    assert score("doc_id % 5 <> 0") > 0.5 * score("false")
    both = odd.select("doc_id", "text", F.lit(True).alias("odd")).union(documents.withColumn("odd", F.lit(False)))
    assert all(r.score < 0 for r in score_texts(both, ~F.col("odd")).where("odd").collect())


@pytest.mark.parametrize("frequent", [0, 60, 1 << 20])
def test_suffix_tree_equals_a_plain_one(odd, monkeypatch, frequent):
    monkeypatch.setattr("cabflow.llm.suffix_tree.FREQUENT_GRAMS", frequent)
    monkeypatch.setattr("cabflow.llm.suffix_tree.BRANCH_GRAMS", max(1, frequent))
    spell = lambda t: b"".join(w.encode().lower().replace(b"\0", b"\1") + b" " for w in WORD.findall(t or "")) + b"\0"
    places = lambda t: [((bytes(DEPTH) + spell(t))[i : i + DEPTH], b) for i, b in enumerate(spell(t))]
    counts = [Counter((c[DEPTH - d :], b) for i, t in enumerate(TEXTS) if i % 2 == 0 for c, b in places(t) * 2) for d in range(DEPTH + 1)]
    after = [{} for _ in counts]
    for level, some in zip(after, counts, strict=True):
        for (context, byte), n in some.items():
            level.setdefault(context, {})[byte] = n

    @functools.cache
    def chance(context: bytes, byte: int) -> float:
        seen = after[len(context)].get(context, {})
        total = sum(seen.values())
        if not context:
            return (seen.get(byte, 0) + 1) / (total + 256)
        weight = 2 * max(1, sum(n > 0 for n in seen.values()))
        own = lambda b: (seen.get(b, 0) + weight * chance(context[1:], b)) / (total + weight)
        gain = sum(n * math.log(own(b) / chance(context[1:], b)) for b, n in seen.items())
        return own(byte) if gain >= 12 else chance(context[1:], byte)

    for r in score_texts(odd, F.expr("doc_id % 2 = 0")).collect():
        assert r.score == pytest.approx(sum(math.log10(chance(c, b)) for c, b in places(TEXTS[r.doc_id])), rel=1e-5), r.doc_id


def test_suffix_tree_keeps_rare_contexts_in_a_large_corpus(spark):
    documents = spark.createDataFrame([("ab " * 600_000,)] + [("quiz vex",)] * 12, "text string")
    score = score_texts(documents, F.lit(True)).where("n_tokens < 10").first().score
    assert score > -15


def unigram_model() -> sentencepiece.SentencePieceProcessor:
    """The same pieces as a unigram model."""
    settings = pytest.importorskip("sentencepiece.sentencepiece_model_pb2").ModelProto()
    with open(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        settings.ParseFromString(f.read())
    settings.trainer_spec.model_type = 1
    return sentencepiece.SentencePieceProcessor(model_proto=settings.SerializeToString())


def test_pieces_come_back_and_agree_with_counts(odd):
    vocabulary = read_vocabulary()
    counted = count_tokens(decode_pieces(encode_pieces(odd, vocabulary), vocabulary), vocabulary)
    for r in counted.collect():
        assert r.decoded == (TEXTS[r.doc_id] or "").replace("▁", " ")
        assert r.n_tokens == len(r.pieces)


def test_pieces_score_as_the_best_of_the_library(spark):
    """Its lattice search finds the best segmentation; of equal ones it may take another."""
    texts = ["the cab waits.", "reconstruction therefore unhappy", "Ein Wagen fährt nachts", "x y z", "déjà vu, señor!"]
    model, vocabulary = unigram_model(), read_vocabulary()
    score = {i: s for _, s, i in vocabulary.pieces}
    found = encode_pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), vocabulary)
    for r in found.collect():
        assert sum(score[i] for i in r.pieces) == sum(score[i] for i in model.nbest_encode_as_ids(r.text, 2)[0])


def test_targets_share_the_excess():
    assert targets([100, 1, 0], [1, 1, 1], 101, 3) == [98, 3, 0]


def test_mix_meets_its_targets(spark, mid_dir):
    mix = queries.source_mix(spark, mid_dir)
    for r in mix.groupBy("source_size", "target").agg(F.sum("taken").alias("taken"), F.max("size").alias("largest")).collect():
        assert abs(r.taken - r.target) <= r.largest
    assert mix.where("taken > 3 * size").count() == 0


def test_mixed_documents_are_those_of_the_mix(spark):
    rows = [(i, "w " * (i % 7), None if i % 5 == 0 else f"s{i % 3}", "x") for i in range(300)] + [(None, None, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    wanted = {r.doc_id: r.copies for r in mix_sources(table).where("copies > 0").collect()}
    taken = mixed_documents(table)
    assert taken.columns == table.columns
    assert {r.doc_id: r["count"] for r in taken.groupBy("doc_id").count().collect()} == wanted
    assert mixed_documents(table.where("false")).count() == 0


def test_languages_of_held_out_documents(spark, odd, mid_dir):
    documents = spark.read.parquet(f"{mid_dir}/documents.parquet")
    profiles = language_profiles(documents.where("doc_id % 4 <> 0"))
    found = identify_language(documents.where("doc_id % 4 = 0"), profiles).where("lang_pred <> 'und' and lang is not null")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    assert {r.doc_id for r in identify_language(odd, profiles).where("lang_pred = 'und'").collect()} == {0, 1, 2, 9}


def test_toxicity_of_held_out_documents(spark, odd, mid_dir):
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet")
    found = queries.toxicity(spark, mid_dir).where("held_out").join(labels, "doc_id").groupBy("toxic").agg(F.avg("predicted")).collect()
    rates = dict(found)
    assert rates[0] < 0.02 and rates[1] > 0.5
    grammar = learn_grammar(odd, labels.where("false"))
    assert all(0 <= r.score < 0.1 for r in score_toxicity(odd, grammar).collect())
