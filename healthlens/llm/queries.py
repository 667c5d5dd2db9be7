"""Ready-made jobs over a folder with the tables documents, labels, benchmark,
conversations and embeddings.  Each takes (spark, tables folder)."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from healthlens.llm.chat_format import conversation_digests, format_conversations
from healthlens.llm.chat_repair import repair_digests
from healthlens.llm.decontaminate import find_test_passages
from healthlens.llm.embedding_dedup import near_vectors
from healthlens.llm import language_model
from healthlens.llm.licenses import fit_licenses, license_scan
from healthlens.llm.quality import fit_quality, quality_score
from healthlens.llm import secrets
from healthlens.llm.simhash import near_duplicates
from healthlens.llm.source_mix import mix_sources
from healthlens.llm.token_counts import token_count
from healthlens.llm.word_runs import word_runs

GOOD_QUALITY = 0.7


def _table(spark, tables, name):
    return spark.read.parquet(f"{tables}/{name}.parquet")


def simhash_groups(spark, tables):
    """Every document with its SimHash fingerprint and near-duplicate group."""
    found = near_duplicates(_table(spark, tables, "documents"), shingle_words=3, max_bits=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_passages(spark, tables):
    """Every document with the words and the items it shares with the benchmark."""
    found = find_test_passages(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def _remainder(divisor):
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def quality_scores(spark, tables):
    """Every document's quality score; ids with remainder 2 of 4 teach nothing."""
    docs = _table(spark, tables, "documents")
    labels = _table(spark, tables, "labels").where(_remainder(4) != 2)
    score = quality_score(F.col("text"), fit_quality(docs, labels))
    return docs.select("doc_id", (_remainder(4) == 2).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= GOOD_QUALITY).cast("int")
    )


def token_counts(spark, tables):
    """Every document's bytes and tokens, and whether it exceeds a context of 2,048."""
    text = F.coalesce("text", F.lit(""))
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counted = _table(spark, tables, "documents").select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"), token_count(F.col("text"), path).alias("n_tokens")
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > 2048)


def source_mix(spark, tables):
    """Every document with the words that a mix of all sources takes from it."""
    mixed = mix_sources(_table(spark, tables, "documents"), weights=(3, 1, 2), share=1.5, most_copies=2)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def near_embeddings(spark, tables):
    """Every embedding with its links at cosine 0.9, its group, and whether it is kept."""
    found = near_vectors(_table(spark, tables, "embeddings"), cosine=0.9)
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def formatted_conversations(turns):
    """Formats a table of conversations and digests what the result reads back as."""
    return conversation_digests(format_conversations(turns))


def repaired_conversations(turns):
    """What is wrong with each conversation, its cheapest repair, and a digest of the result."""
    return repair_digests(turns).withColumnRenamed("edits", "audit")


def periodic_runs(docs):
    """Every document's periodic runs: their number, the one that repeats most often,
    and digests of all runs and of the text without repetitions."""
    runs = F.col("found.runs")

    def better(best, run):
        return F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best)

    best = F.when(F.size(runs) > 0, F.aggregate(runs, F.get(runs, F.lit(0)), better))
    lines = F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = docs.select("doc_id", word_runs(F.col("text"), shortest=24, repeats=3).alias("found"))
    return found.select("*", best.alias("best")).select(
        "doc_id", F.size(runs).cast("long").alias("n_runs"), "best.*",
        F.floor(F.lit(1000) * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("found.collapsed", 256).alias("collapsed_sha256"),
    )


def secret_spans(spark, tables):
    """Every document's secrets: counts and digest of the proved ones, all spans, and
    how many are no copied examples.  A source owns its documents."""
    found = secrets.find_secrets(_table(spark, tables, "documents"), "doc_id", F.col("doc_id"), F.col("source"))

    def number(test):
        return F.size(F.filter("secrets", test)).cast("long")

    def listed(spans):
        kinds = F.array(*map(F.lit, secrets.KINDS))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")

    counts = [number(lambda s: s["kind"] == i).alias(f"n_{kind}") for i, kind in enumerate(secrets.RULES)]
    proved = F.filter("secrets", lambda s: s["proved"])
    return found.select(
        "doc_id", *counts, F.sha2(listed(proved), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
        number(lambda s: ~s["copied"]).alias("n_live"),
    )


def license_notices(spark, tables):
    """Every paragraph of a document that reads like a licence notice, with its family."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    return license_scan(docs, fit_licenses(docs))


def language_model_scores(spark, tables):
    """Every document's language-model score; ids with remainder 2 of 7 teach nothing."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    held_out = F.coalesce(_remainder(7) == 2, F.lit(False))
    model = language_model.train(docs.where(~held_out))
    return language_model.score(docs, model).withColumns({"held_out": held_out, "train_tokens": F.lit(model.tokens).cast("long")})
