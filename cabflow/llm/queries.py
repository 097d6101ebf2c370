"""The corpus operators over the tables of a folder, with the settings used in production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm.language import identify_language, language_profiles
from cabflow.llm.mixing import mix_sources
from cabflow.llm.near_duplicates import near_duplicates
from cabflow.llm.near_vectors import near_vectors
from cabflow.llm.passages import remove_repeated_passages
from cabflow.llm.pieces import decode_pieces, encode_pieces
from cabflow.llm.quality import assess_quality
from cabflow.llm.repeated_words import remove_repeated_words
from cabflow.llm.staging import fold
from cabflow.llm.suffix_tree import score_texts
from cabflow.llm.token_count import count_tokens
from cabflow.llm.toxicity import Grammar, learn_grammar, score_toxicity
from cabflow.llm.vocabulary import read_vocabulary
from cabflow.sources.tables import read_table

TOXIC_FROM = 0.7


def toxicity_grammar(documents: DataFrame, labels: DataFrame) -> Grammar:
    """Grammar learnt from the labelled documents outside the held-out third."""
    known = labels.select("doc_id", "toxic").where(F.col("toxic").isNotNull() & (fold(F.col("doc_id"), 3) != 1))
    return learn_grammar(documents, known)


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score and predicted (1 from 0.7)."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    grammar = toxicity_grammar(documents, read_table(spark, data_dir, "labels"))
    return score_toxicity(documents, grammar).select(
        "doc_id",
        (fold(F.col("doc_id"), 3) == 1).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken from every document by a mix of sources weighted 5, 2 and 1 in turn."""
    mix = mix_sources(read_table(spark, data_dir, "documents").select("doc_id", "text", "source"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).cast("long").alias("taken"))


def language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learnt outside the held-out fifth."""
    documents = read_table(spark, data_dir, "documents")
    profiles = language_profiles(documents.where(fold(F.col("doc_id"), 5) != 0))
    return identify_language(documents.select("doc_id", "text"), profiles).select(
        "doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of every document by sets of two-word shingles that are 80 % alike; one of each group is kept."""
    return near_duplicates(read_table(spark, data_dir, "documents"), words=2, percent=80)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and group of every vector, by a cosine of 0.98 or more to others of its label."""
    return near_vectors(read_table(spark, data_dir, "embeddings"), least=0.98)


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule statistics of every document, whether it fails the base rules and whether it is kept."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return assess_quality(documents, read_table(spark, data_dir, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "path_length"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of unigram pieces of every document."""
    return count_tokens(read_table(spark, data_dir, "documents").select("doc_id", "text"), read_vocabulary()).select("doc_id", "n_tokens")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every document by a suffix tree and by single words, learnt outside the held-out seventh."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_texts(documents, fold(F.col("doc_id"), 7) != 2).select(
        "doc_id", (fold(F.col("doc_id"), 7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document, and whether decoding them gives the text back."""
    vocabulary = read_vocabulary()
    encoded = encode_pieces(read_table(spark, data_dir, "documents").select("doc_id", "text"), vocabulary)
    return decode_pieces(encoded, vocabulary).select(
        "doc_id", "pieces", F.size("pieces").alias("n_pieces"), (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once passages of 400 bytes that occur elsewhere are cut, as counts and a digest."""
    cut = remove_repeated_passages(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, x: total + x["to"] - x["from"])
    return cut.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("remaining", 256).alias("kept_sha256"),
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once runs of 35 words that occur elsewhere are cut, as counts and a digest."""
    cut = remove_repeated_words(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("remaining", 256).alias("kept_sha256"))
