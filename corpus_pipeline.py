"""From raw documents to token ids: the stages that prepare a corpus for model training.

Each stage takes the session, the documents its predecessor left and the
folder of the source tables.  Between stages the documents are written to the
shared checkpoint folder and read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm.mixing import mixed_documents
from cabflow.llm.near_duplicates import near_duplicates
from cabflow.llm.passages import remove_repeated_passages
from cabflow.llm.pieces import encode_pieces
from cabflow.llm.queries import TOXIC_FROM, toxicity_grammar
from cabflow.llm.staging import staged
from cabflow.llm.toxicity import score_toxicity
from cabflow.llm.vocabulary import read_vocabulary
from cabflow.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity stays below the threshold."""
    grammar = toxicity_grammar(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return score_toxicity(docs, grammar).where(F.col("score") < TOXIC_FROM).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group whose five-word shingles are 80 % alike, the one with the smallest id.

    Rows that repeat an id, or have none, are told apart, so that one of equal
    texts stays.  Texts without words are alike if they and their ids are equal.
    """
    order = F.asc_nulls_last("doc_id"), F.xxhash64("text"), F.monotonically_increasing_id()
    rows = staged(docs.select(*COLUMNS).orderBy(*order).withColumn("row", F.monotonically_increasing_id()), "rows")
    found = staged(near_duplicates(rows.select(F.col("row").alias("doc_id"), "text"), words=5, percent=80).where("kept"), "kept")
    found = found.select(F.col("doc_id").alias("row"), "n_shingles")
    wordless = rows.join(found.where("n_shingles = 0"), "row", "left_semi").groupBy("doc_id", "text").agg(F.min("row").alias("row"))
    kept = found.where("n_shingles > 0").select("row").union(wordless.select("row"))
    return rows.join(kept, "row", "left_semi").select(*COLUMNS)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of more than 50 words that occur more than once; those of nothing else go."""
    cut = remove_repeated_passages(docs, words=51)
    some = F.size("removed") > 0
    text = F.when(some, F.col("remaining").cast("string")).otherwise(F.col("text"))
    return (
        cut.withColumn("text", text)
        .where(~some | F.col("text").rlike(r"[^ \t-\r]"))
        .withColumn("n_chars", F.when(some, F.length("text").cast("long")).otherwise(F.col("n_chars")))
        .select(*COLUMNS)
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed_documents(docs).select(*COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return encode_pieces(docs, read_vocabulary()).select("doc_id", "source", "pieces")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_to_weights),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
