"""The corpus jobs over a folder of Parquet tables, each with its production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.llm.decontaminate import benchmark_matches
from cellcast.llm.hash_forest import nearest_vectors
from cellcast.llm.licence_scan import licence_matches
from cellcast.llm.licences import TEMPLATES
from cellcast.llm.line_dedup import drop_common_lines
from cellcast.llm.mixing import mix_sources
from cellcast.llm.near_duplicates import near_duplicate_classes
from cellcast.llm.periodic_runs import collapse_runs
from cellcast.llm.quality import quality_scores
from cellcast.llm.resampling import resample
from cellcast.llm.secret_scan import find_secrets
from cellcast.llm.substring_dedup import drop_repeated_passages
from cellcast.llm.tables import read
from cellcast.llm.url_filter import judge_urls
from cellcast.llm.warc import derived_records

SOURCE_WEIGHTS = (3, 1, 2)
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's lines, those shared by ten or more documents, and the hash of what stays."""
    kept = drop_common_lines(read(spark, folder, "documents"), min_documents=10)
    return kept.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's calibrated probability of good quality."""
    return quality_scores(read(spark, folder, "documents"), read(spark, folder, "labels"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a mix of one and a half times the corpus takes from every document."""
    mix = mix_sources(read(spark, folder, "documents"), sources=F.array("source"), weights=SOURCE_WEIGHTS)
    return mix.select("doc_id", "size", "source_size", "target", "taken", "copies")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near duplicates, by sets of four-word shingles."""
    return near_duplicate_classes(read(spark, folder, "documents"), shingle=4)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that stand in documents, exactly or reworded."""
    return benchmark_matches(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words, those in passages of 35 words found elsewhere, and the hash of what stays."""
    kept = drop_repeated_passages(read(spark, folder, "documents"), length=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, among all of them."""
    return nearest_vectors(read(spark, folder, "embeddings"), queries=F.col("vec_id") % 20 == 0)


def licence_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold the text or the notice of a known licence."""
    return licence_matches(read(spark, folder, "documents"), TEMPLATES)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The rule and the verdict for every page's address."""
    return judge_urls(read(spark, folder, "pages"), URL_RULES)


def page_derivatives(spark: SparkSession, folder: str) -> DataFrame:
    """A metadata and a plain-text record for every page."""
    return derived_records(read(spark, folder, "pages"))


def target_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark, and its rank if it is among the five percent drawn."""
    drawn = resample(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's secrets: counts of the three general kinds, their hash, and all spans."""
    def of(*kinds: str) -> F.Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    def listed(spans: F.Column | str) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = find_secrets(read(spark, folder, "documents"))
    return found.select(
        "doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(listed(of("assign", "access", "hex")).cast("binary"), 256).alias("base_sha256"), listed("secrets").alias("spans"))


def run_report(docs: DataFrame) -> DataFrame:
    """Every document's periodic runs: their number and hash, the one of most periods, and the hash of what stays."""
    def longer(best: F.Column, run: F.Column) -> F.Column:
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | more, run).otherwise(best)

    runs = collapse_runs(docs)
    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    top = F.reduce("runs", F.lit(None).cast("struct<start:long,length:long,period:long>"), longer)
    return runs.withColumn("top", top).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.floor(1000 * F.col("top.length") / F.col("top.period")).alias("exponent_milli"),
        F.sha2(F.array_join(line, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
