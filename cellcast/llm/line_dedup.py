"""Removal of lines that many documents share, with DataFrame functions only.

Lines travel as 96-bit hashes with their document and position, never as text.
They are range-partitioned by (hash, document, position), so a line that stands
in a third of all documents is spread over many partitions; within each, the
sorted stream is folded into one row per hash, holding its first occurrence
and its documents, before anything is gathered by hash. The outcome per
document is a bitmap of the lines to keep, compressed to runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcast.llm.tables import row_key, stored

BLANKS = " \t\n\x0b\x0c\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _lines(text: str) -> F.Column:
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)


def line_keep_runs(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                   min_documents: int = 10, min_length: int = 1, keep_first: bool = False) -> DataFrame:
    """(row, n_dropped, keep) of each document that loses lines.

    ``row`` is row_key(id_column, text_column) and ``keep`` lists the runs of
    lines that stay as (first, length), from 0. Two lines are the same if they
    agree after stripping ASCII white space and lower-casing A-Z. Lines of at
    least ``min_length`` characters found in at least ``min_documents``
    documents go; with ``keep_first`` the first one, by document id and
    position, stays. Repeated rows count as one document.
    """
    line = F.translate(F.btrim(F.col("line"), F.lit(BLANKS)), _UPPER, _UPPER.lower())
    # Written once: finding the ranges, sorting and looking up the common lines each read the hashes.
    lines = stored(docs.select(row_key(id_column, text_column).alias("row"), F.col(id_column).alias("id"),
                               F.posexplode(_lines(text_column)).alias("pos", "line"))
                   .withColumn("line", line).where(F.length("line") >= min_length)
                   .select(F.xxhash64("line").alias("h1"), F.hash("line", F.lit(1)).alias("h2"), "id", "row", "pos"))
    ordered = (lines.repartitionByRange("h1", "h2", "id", "row", "pos")
               .sortWithinPartitions("h1", "h2", "id", "row", "pos"))
    per_document = ordered.groupBy("h1", "h2", "id", "row").agg(F.min("pos").alias("pos"))
    common = (per_document.groupBy("h1", "h2")
              .agg(F.count("*").alias("documents"), F.min(F.struct("id", "row", "pos")).alias("first"))
              .where(F.col("documents") >= min_documents))
    dropped = lines.join(common, ["h1", "h2"])
    if keep_first:
        dropped = dropped.where((F.col("row") != F.col("first.row")) | (F.col("pos") != F.col("first.pos")))
    gone = dropped.groupBy("row").agg(F.array_sort(F.collect_set("pos")).alias("gone"))
    # The lines between one dropped line and the next stay; the last run is open-ended.
    edges = F.concat(F.array(F.lit(-1)), F.col("gone"), F.array(F.lit(2**31 - 1)))
    runs = F.zip_with(F.slice(edges, F.lit(1), F.size("gone") + 1), F.slice(edges, F.lit(2), F.size("gone") + 1),
                      lambda a, b: F.struct((a + 1).alias("first"), (b - a - 1).alias("length")))
    return gone.select("row", F.size("gone").alias("n_dropped"),
                       F.filter(runs, lambda r: r["length"] > 0).alias("keep"))


def drop_common_lines(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                      min_documents: int = 10, min_length: int = 1, keep_first: bool = False) -> DataFrame:
    """The documents without the lines that line_keep_runs() drops.

    Lines are the stretches between line feeds; a null or empty text is one
    empty line. Kept lines are unchanged. Adds n_lines (before dropping) and
    n_dropped, in place of columns of these names; all others and all rows stay.
    """
    keep = line_keep_runs(docs, id_column=id_column, text_column=text_column, min_documents=min_documents,
                          min_length=min_length, keep_first=keep_first).withColumnRenamed("row", "_row") \
        .withColumnRenamed("keep", "_keep").withColumnRenamed("n_dropped", "_dropped")
    marked = docs.withColumn("_row", row_key(id_column, text_column)).join(keep, "_row", "left")
    lines = _lines(text_column)
    kept = F.array_join(F.flatten(F.transform(
        "_keep", lambda run: F.slice(lines, run["first"] + 1, run["length"]))), "\n")
    return (marked.withColumns({
        "n_lines": F.size(lines).cast("long"),
        "n_dropped": F.coalesce("_dropped", F.lit(0)).cast("long"),
        text_column: F.when(F.col("_keep").isNull(), F.col(text_column)).otherwise(kept)})
        .select(*[c for c in docs.columns if c not in ("n_lines", "n_dropped")], "n_lines", "n_dropped"))
