"""Reports of the corpus operators over whole tables, each a function of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nutriprofile.llm import decontamination, exact_dedup, html_text, language_id, licenses, mixing, near_dedup, repeats, resampling, secrets, toxicity
from nutriprofile.sources.tables import read_table


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group with the same text?"""
    return exact_dedup.duplicate_groups(read_table(spark, data_dir, "documents", ["doc_id", "text"]))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words does each document give to a mix of the sources by weight 3, 1, 2?"""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "source"])
    return mixing.mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which words of each document stand in passages of at least ten words from the benchmark?"""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    found = decontamination.contamination(docs, read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents have nearly the same three-word shingles, directly or by way of others?"""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return near_dedup.near_duplicate_groups(docs, shingle=3, distance=3).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which language is each document in, for a model that hasn't seen a quarter of them?"""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "lang"])
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    model = language_id.train(docs.where(F.coalesce(~held_out, F.lit(True))))
    return docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), language_id.identify(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"), F.col("found.rejected").alias("rejected"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is the article of each web page?"""
    pages = read_table(spark, data_dir, "pages", ["page_id", "url", "html"])
    return pages.select("page_id", "url", html_text.extract_main_text(F.col("html")).alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long"))


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which licences does each document name or quote, and where are they named?"""
    found = licenses.scan_licenses(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    named = F.filter("matches", lambda m: m["is_base"])

    def labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size(named).cast("long").alias("n_base"),
        F.array_min(F.transform(named, lambda m: m["start"])).cast("long").alias("first_word"),
        F.array_max(F.transform(named, lambda m: m["start"])).cast("long").alias("last_word"),
        labels(named).alias("base_labels"), labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["score"])), F.lit(0.0)).alias("score"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where does each document hold passwords, keys, digests or other random strings?"""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    found = secrets.scan_secrets(docs, secrets.train_ratios(secrets.labelled_strings(docs)))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    known = F.filter("spans", lambda s: s["kind"] != secrets.RANDOM)
    counts = [F.size(F.filter("spans", _of_kind(kind))).cast("long").alias(f"n_{kind}") for kind, *_ in secrets.FORMS]
    return found.select("doc_id", *counts, F.sha2(joined(known), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def _of_kind(kind: str):
    return lambda span: span["kind"] == kind


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of each document without the 400-byte strings that stand anywhere else too?"""
    return repeats.remove_repeats(read_table(spark, data_dir, "documents", ["doc_id", "text"]), length=400)


def target_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which tenth of the documents is drawn to resemble the benchmark, and how close is each?"""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return resampling.importance_ranks(docs, read_table(spark, data_dir, "benchmark")).drop("row_key")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely is each document toxic, for a model that hasn't seen the labels of a quarter of them?"""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    labels = read_table(spark, data_dir, "labels", ["doc_id", "toxic"])

    def held_out(doc_id: Column) -> Column:
        return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(4)) == 2, F.lit(False))

    model = toxicity.train(docs, labels.where(~held_out(F.col("doc_id"))))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int"))
