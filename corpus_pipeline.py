"""Prepares a text corpus for training: from raw documents to packed sequences.

Each stage reads the whole result of the one before, which :func:`run` writes to
the shared folder, so a lost executor costs no more than the running stage.
These tables stay there until the folder is cleared.

Defined results: null, empty and short texts fail the quality rules; rows with a
null id are kept, but are no earlier document to others; of rows that repeat an
id one stays; an empty table gives no pieces.  Extra columns pass through all
stages but the last, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens.llm import near_duplicates, packing, pseudonyms, quality_rules, repeated_passages
from weblens.llm.jobs import documents, pseudonym_key
from weblens.session import new_work_dir


def set_aside(docs: DataFrame) -> DataFrame:
    """Ids and texts, with all other columns in one, where their names clash with none that a stage adds."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("__none"), *others).alias("__others"))


def put_back(made: DataFrame, docs: DataFrame, text: Column | None = None) -> DataFrame:
    """The columns of ``docs``, with ``text`` and its length in place of the old ones if given."""
    new = {"text": F.col("text")} if text is None else {"text": text, "n_chars": F.length(text).cast("long")}
    new["doc_id"] = F.col("doc_id")
    return made.select(*[(new[c] if c in new else F.col("__others").getField(c)).alias(c) for c in docs.columns])


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that fail no quality rule."""
    return put_back(quality_rules.with_ledger(set_aside(docs)).where(quality_rules.passes(quality_rules.FULL)), docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that stand in an earlier one.  Texts that lose
    nothing keep their line breaks."""
    cut = repeated_passages.without_repeats(set_aside(docs))
    return put_back(cut, docs, F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text")))


def private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with pseudonyms in place of personal data."""
    return put_back(pseudonyms.with_pseudonyms(set_aside(docs), pseudonym_key(spark)), docs, F.col("text"))


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of training sequences with their token ids."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_copies),
    ("repeated passages", repeats),
    ("personal data", private_data),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, applied to the folder's ``documents``."""
    docs = documents(spark, sf_dir)
    for _, stage in STAGES:
        path = new_work_dir(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
