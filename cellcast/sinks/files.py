"""Writing the training log and the fold models under an output root.

Paths are relative to the root, which a cluster must place on a shared
file system; all writes go through Spark so that any Hadoop file system
works. Rewriting for the same run date replaces earlier output.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellcast import columns as C
from cellcast.functions.names import log_path_text, model_path_text

LOG_COLUMNS = ["learning_date", C.REGION_NAME, "model", "data_set", "foldNumber", "r2_score"]
LOG_SCHEMA = T.StructType([
    T.StructField("learning_date", T.StringType()),
    T.StructField(C.REGION_NAME, T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("data_set", T.StringType()),
    T.StructField("foldNumber", T.IntegerType()),
    T.StructField("r2_score", T.DoubleType()),
])
MANIFEST_SCHEMA = T.StructType([
    T.StructField(C.REGION_NAME, T.StringType()),
    T.StructField("target", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("run_date", T.StringType()),
    T.StructField("fold", T.IntegerType()),
    T.StructField("path", T.StringType()),
])


def join_path(root: str, rel: str) -> str:
    return f"{root.rstrip('/')}/{rel}"


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def _write_single_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as one CSV file, not a folder, replacing an earlier file."""
    spark = df.sparkSession
    fs_api = spark.sparkContext._jvm.org.apache.hadoop.fs
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    staging, target = fs_api.Path(f"{path}.staging-{uuid.uuid4().hex}"), fs_api.Path(path)
    fs = target.getFileSystem(conf)
    df.write.option("header", True).csv(staging.toString())
    try:
        part = fs.globStatus(fs_api.Path(staging, "part-*"))[0].getPath()
        fs_api.FileUtil.copy(fs, part, fs, target, False, True, conf)
    finally:
        fs.delete(staging, True)


def write_log_csv(log: DataFrame, root: str, run_date: str,
                  targets: Iterable[str] = (C.BETA.name, C.ALPHA.name)) -> list[str]:
    """One CSV per target at logs/{target}_log_{date}.csv, with header, in log order.

    The log holds at most 80 rows per region, so each target's file is
    written by a single task, sorted by region name, model, side and fold.
    """
    paths = []
    for target in targets:
        path = join_path(root, log_path_text(target, run_date))
        _write_single_csv(
            log.where(F.col("target") == target)
            .select(*LOG_COLUMNS)
            .repartition(1)
            .sortWithinPartitions(C.REGION_NAME, "model", "data_set", "foldNumber"), path)
        paths.append(path)
    return paths


def read_log_csv(spark: SparkSession, root: str, run_date: str,
                 targets: Iterable[str] = (C.BETA.name, C.ALPHA.name)) -> DataFrame:
    """The logs read back, with the target taken from the file name."""
    parts = []
    for target in targets:
        path = join_path(root, log_path_text(target, run_date))
        df = spark.read.option("header", True).schema(LOG_SCHEMA).csv(path)
        name = F.regexp_extract(F.input_file_name(), r"/([^/]+)_log_[0-9]{8}\.csv", 1)
        parts.append(df.withColumn("target", name))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("learning_date", C.REGION_NAME, "target", "model", "data_set",
                      "foldNumber", "r2_score")


def save_fold_models(spark: SparkSession, root: str, run_date: str,
                     saved: Iterable[tuple[str, str, str, int, object]]) -> DataFrame:
    """Save (region name, target, family, fold, model) entries; return their manifest.

    Each model is a small Spark job of its own, so several are saved at a time.
    """
    def save(entry: tuple[str, str, str, int, object]) -> tuple:
        region_name, target, family, fold, model = entry
        rel = model_path_text(region_name, target, run_date, fold)
        model.save(spark, join_path(root, rel))
        return region_name, target, family, run_date, int(fold), rel

    with ThreadPoolExecutor(max_workers=8) as pool:
        return spark.createDataFrame(list(pool.map(save, saved)), MANIFEST_SCHEMA)
