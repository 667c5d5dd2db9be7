"""A pipeline that turns raw documents into a mixed training corpus.

Each stage takes (spark, docs, tables folder) and returns the documents it
keeps; `run` writes every stage's result below the session's
spark.checkpoint.dir and reads it back as the next stage's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from healthlens.llm.decontaminate import find_test_passages
from healthlens.llm.personal_data import fit_spans, redact
from healthlens.llm.quality import fit_quality, quality_score
from healthlens.llm.queries import GOOD_QUALITY
from healthlens.llm.simhash import near_duplicates
from healthlens.llm.source_mix import mix_sources
from healthlens.llm.text import free_name
from healthlens.session import scratch_path, written


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops the documents that the quality model rejects."""
    weights = fit_quality(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return docs.where(quality_score(F.col("text"), weights) >= GOOD_QUALITY)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps one row of each near-duplicate group: the one with the smallest id,
    and one of these if the id repeats.  Rows without an id come last.

    Ids may be null or name unlike texts, so rows are told apart by numbers of
    their own, which are stored because a later reading could number them anew.
    """
    row = free_name(docs, "row")
    numbered = written(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(row).alias("row"))
    groups = near_duplicates(numbered.select(place.alias("place"), "text"), id_col="place", shingle_words=3, max_bits=3)
    dropped = groups.where("place.row <> component_id.row").select(F.col("place.row").alias(row))
    return numbered.join(written(dropped, "dropped"), row, "left_anti").drop(row)


def drop_contaminated_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops the documents that hold a passage of the benchmark."""
    whole = docs.select(F.struct("*").alias("doc"), "text")
    marked = find_test_passages(whole, spark.read.parquet(f"{tables}/benchmark.parquet"))
    return marked.where("n_hit = 0").select("doc.*")


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replaces personal data and secrets in the texts by their kind."""
    return redact(docs, fit_spans(docs))


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Takes the sources at weights 3, 1 and 2 in turn, and each document as
    often as the new column `copies` says; those not taken go."""
    return mix_sources(docs, weights=(3, 1, 2), share=1.5, most_copies=2).where("copies > 0")


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated_documents),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_to_target_weights),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Applies all stages to the whole `documents` table."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        target = scratch_path(spark, name)
        stage(spark, docs, tables).write.parquet(target)
        docs = spark.read.parquet(target)
    return docs
