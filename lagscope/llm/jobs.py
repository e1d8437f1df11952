"""The corpus operators applied to a folder of tables: (spark, tables_dir) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lagscope.llm import contamination, dialogues, fuzzy_lines, licences, mixture, near_duplicates, neighbours, token_counts, token_store, toxicity, url_reputation
from lagscope.llm.tables import read_table
from lagscope.sources.storage import new_work_dir


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of word pairs are at least 80% alike."""
    return near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"), shingle=2, percent=80)


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold at least half of a benchmark item's words in shared passages."""
    return contamination.leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def default_tokenizer() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def store_tokens(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's place, length and checksum in a new token store."""
    path = new_work_dir(spark, "tokens")
    token_store.write_tokens(read_table(spark, tables_dir, "documents"), path, tokenizer or default_tokenizer())
    return token_store.read_documents(spark, path)


def count_tokens(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's number of tokens, and whether it has more than 512."""
    return token_counts.token_counts(read_table(spark, tables_dir, "documents"), tokenizer or default_tokenizer())


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The share of each document in a mix of all sources, labelled quality deciding within a source."""
    return mixture.mixed(read_table(spark, tables_dir, "documents"), quality_weights(read_table(spark, tables_dir, "labels")))


def quality_weights(labels: DataFrame) -> DataFrame:
    """A quality weight per labelled document: 2 for good ones, 0.5 for bad ones."""
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id")
    return known.agg(F.when(F.avg("quality") >= 0.5, 2.0).otherwise(0.5).alias("quality"))


def _held_out() -> Column:
    """A third of all documents, whose labels are never learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> toxicity.Lexicon:
    return toxicity.learn(docs, labels.where(~_held_out()))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability of being toxic; 1 is predicted from 0.7 on."""
    docs = read_table(spark, tables_dir, "documents")
    scored = toxicity.toxicity(docs, learn_toxicity(docs, read_table(spark, tables_dir, "labels")))
    return scored.select("doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


#: Paths that editors allow or block whatever the reputation of their hosts.
URL_RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block"))


#: Parts of a page that nobody reads: comments, scripts, styles and tags.
UNSEEN = r"(?is)<!--.*?(?:-->|\z)|<(script|style)\b.*?(?:</\1\s*>|\z)|</?[a-z!?][^>]*>"


def garbled(html: Column) -> Column:
    """Whether at least a tenth of the words that a page shows have signs in a row that belong in no prose."""
    shown = F.regexp_replace(html, UNSEEN, " ")
    signs = F.regexp_count(shown, F.lit(r"(?:[*#$%]{3}|(?:&amp;){3})\S*"))
    return (signs > 0) & (10 * signs >= F.regexp_count(shown, F.lit(r"\S+")))


def filter_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A verdict on every page's URL.

    A page counts as failed when signs that belong in no prose stand in a row
    throughout its text, as in garbled or generated text."""
    pages = read_table(spark, tables_dir, "pages")
    return url_reputation.judge(pages.select("page_id", "url", garbled(F.col("html")).alias("failed")), URL_RULES)


def recognise_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document states."""
    return licences.recognise(read_table(spark, tables_dir, "documents"))


def search_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return neighbours.nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def rotate_dialogues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation as a training example for each of its participants."""
    return dialogues.perspectives(read_table(spark, tables_dir, "conversations"))


def group_fuzzy_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line with its group of near copies and whether it is the occurrence that stays."""
    return fuzzy_lines.group_lines(read_table(spark, tables_dir, "documents"))
