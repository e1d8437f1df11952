"""From raw documents to token ids: the stages of a training corpus.

Each stage takes the documents that the one before kept and returns those it
keeps; the last one stores them as token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lagscope.llm import contamination, jobs, mixture, near_duplicates, token_store, toxicity
from lagscope.llm.tables import keep, read_table
from lagscope.sources.storage import new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a lexicon learned from their labels does not find toxic."""
    return toxicity.drop_toxic(docs, jobs.learn_toxicity(docs, read_table(spark, tables_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return contamination.drop_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixture.take_mix(docs, jobs.quality_weights(read_table(spark, tables_dir, "labels")))


def store_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place, length and checksum of every document in a new token store."""
    path = new_work_dir(spark, "tokens")
    token_store.write_tokens(docs, path, jobs.default_tokenizer())
    return token_store.read_documents(spark, path)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixture", mix_sources),
    ("token ids", store_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables, each written before the next one reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = keep(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
