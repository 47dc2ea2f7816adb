"""From raw documents to a training mix: five stages, each over all that the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.llm.decontaminate import benchmark_matches
from cellcast.llm.line_dedup import drop_common_lines
from cellcast.llm.mixing import mix_sources
from cellcast.llm.near_duplicates import near_duplicate_classes
from cellcast.llm.quality import quality_scores
from cellcast.llm.queries import SOURCE_WEIGHTS
from cellcast.llm.tables import read, row_key, stored


def identified(docs: DataFrame) -> DataFrame:
    """The documents with an id in every row (_id): those without one get a number above the usual ids, made from the text."""
    made = F.shiftrightunsigned(row_key("doc_id", "text"), 2).bitwiseOR(F.lit(1 << 62))
    return docs.withColumn("_id", F.coalesce(F.col("doc_id").cast("long"), made))


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    rows = identified(docs)
    scores = quality_scores(rows, read(spark, folder, "labels").withColumnRenamed("doc_id", "_id"), id_column="_id")
    return rows.join(scores.where("predicted = 0").select("_id").distinct(), "_id", "left_anti").select(docs.columns)


def own_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that stood in ten or more documents before.

    The first of these keeps the line. Documents that lose their last line go.
    """
    whole = docs.select(F.struct(*docs.columns).alias("whole"), "doc_id", "text")
    kept = drop_common_lines(whole, min_documents=10, keep_first=True).where("n_dropped = 0 or trim(text) != ''")
    changed = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("n_dropped") > 0, F.length("text").cast(docs.schema["n_chars"].dataType)) \
            .otherwise(F.col("whole.n_chars"))
    return kept.select(*[changed.get(c, F.col("whole")[c]).alias(c) for c in docs.columns])


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near duplicates: the one with the smallest id, or one without if none has any."""
    # Equal texts without an id would get the same one, and count as one document.
    loose = F.col("doc_id").isNull() & F.coalesce(F.col("text").rlike(r"\S"), F.lit(False))
    rows = identified(docs.where(~loose).union(docs.where(loose).dropDuplicates(["text"])))
    copies = near_duplicate_classes(rows, id_column="_id").where("not kept").select("_id").distinct()
    return rows.join(copies, "_id", "left_anti").select(docs.columns)


def unseen_by_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    rows = identified(docs)
    leaks = benchmark_matches(rows, read(spark, folder, "benchmark"), id_column="_id").select("_id").distinct()
    return rows.join(leaks, "_id", "left_anti").select(docs.columns)


def training_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents of the mix, each with how often it is taken (mix_copies)."""
    mix = mix_sources(docs, sources=F.array("source"), weights=SOURCE_WEIGHTS).where("copies > 0") \
        .select(F.col("row").alias("_row"), F.col("copies").alias("mix_copies")).dropDuplicates(["_row"])
    return docs.drop("mix_copies").withColumn("_row", row_key("doc_id", "text")).join(mix, "_row").drop("_row")


STAGES = [
    ("quality classifier", good_quality),
    ("line dedup", own_lines),
    ("near-duplicate removal", distinct_documents),
    ("benchmark decontamination", unseen_by_benchmarks),
    ("source mix", training_mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The training mix of a folder's documents; every stage's result is written to the shared folder."""
    docs = read(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
