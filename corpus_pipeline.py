"""From raw documents to training tokens in five stages.

Each stage takes the documents its predecessor kept, written as Parquet and read again, so a lost
executor costs at most the work since the last stage. The first four return documents with their
columns; the last returns token ids.

Documents may lack an id or share one, so the first stage gives each row a key of its own, which is
written with it. The stages after it tell rows apart by that key and hand it on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockfold.llm import exact_dedup, language, mixing, ngram_join, piece_matching
from blockfold.llm.tables import Stage, read_table

KEY = "corpus_row_key"


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in a language that the classifier knows; those that it rejects go."""
    return language.accepted(docs, language.fit(docs)).withColumn(KEY, F.monotonically_increasing_id())


def one_of_equal(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of equal texts."""
    kept = exact_dedup.exact_duplicates(docs, id_col=KEY).filter("kept").select(F.col("doc_id").alias(KEY))
    return docs.join(kept.hint("merge"), KEY, "left_semi").select(docs.columns)


def one_of_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies."""
    kept = ngram_join.similar_documents(docs, id_col=KEY).filter("doc_id = component_id").select(F.col("doc_id").alias(KEY))
    return docs.join(kept.hint("merge"), KEY, "left_semi").select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: never, once or twice."""
    taken = mixing.mix(docs, F.array("source"), id_col=KEY).filter("passes > 0").select(F.col("doc_id").alias(KEY), "passes")
    # Documents travel as one column, so that theirs may have any name.
    whole = docs.select(KEY, F.struct("*").alias("document")).join(taken.hint("merge"), KEY)
    return whole.select("document", F.explode(F.sequence(F.lit(1), F.col("passes")))).select("document.*")


def tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The token ids of each document."""
    return piece_matching.encode_documents(docs, piece_matching.default_model())


STAGES = [
    ("known language", known_language),
    ("one of equal texts", one_of_equal),
    ("one of near copies", one_of_similar),
    ("mix of sources", mixed),
    ("tokens", tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents below ``root``."""
    stage = Stage(spark, "corpus-pipeline")
    docs = read_table(spark, root, "documents")
    for _, apply in STAGES[:-1]:
        docs = stage.save(apply(spark, docs, root))
    return STAGES[-1][1](spark, docs, root)
