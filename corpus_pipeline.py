"""A corpus cleaned and packed for training a language model, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns the documents that it keeps,
with the columns of ``documents``; the last returns the packed pieces.  Toxic texts and
benchmark leaks are dropped row by row, whatever their ``doc_id``.  Rows without
``doc_id`` have no near duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barline.llm.decontamination import without_leaks
from barline.llm.histogram_packing import pack_documents
from barline.llm.near_duplicates import near_duplicate_groups
from barline.llm.repeated_words import WINDOW_WORDS, remove_repeated_words
from barline.llm.storage import Steps
from barline.llm.tables import read_table
from barline.llm.tokens import default_tokenizer
from barline.llm.toxicity import train, without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that the toxicity classifier scores below its threshold."""
    return without_toxic(docs, train(docs, read_table(spark, folder, "labels")))


def once_each(docs: DataFrame) -> DataFrame:
    """One of all rows with the same ``doc_id`` and text."""
    ids = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    repeated = Steps(docs.sparkSession, "repeated-rows").write(ids, "ids")
    if repeated.isEmpty():
        return docs
    return docs.join(repeated, "doc_id", "left_anti").unionByName(
        docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of every group that shares at least 80% of its five-word shingles."""
    docs = once_each(docs)
    return docs.join(near_duplicate_groups(docs).where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages of 50 words or more that an earlier document holds; drop what is left empty by it."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    cut = remove_repeated_words(docs.select("doc_id", "text", F.struct(*others).alias("others")), WINDOW_WORDS, "others")
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("others.n_chars")).alias("n_chars")
    return cut.where("n_removed = 0 or n_removed < n_words").select(
        [n_chars if c == "n_chars" else F.col(f"others.`{c}`") if c in others else c for c in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that repeat no benchmark item."""
    return without_leaks(docs, read_table(spark, folder, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the remaining documents into sequences of 1024 token ids."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``, each writing what the next one reads; only the last one's table stays."""
    steps = Steps(spark, "corpus")
    docs = read_table(spark, folder, "documents")
    for i, (name, stage) in enumerate(STAGES):
        docs = steps.write(stage(spark, docs, folder), name)
        if i:
            steps.drop(STAGES[i - 1][0])
    return docs
