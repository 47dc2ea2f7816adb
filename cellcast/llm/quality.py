"""A quality classifier: ridge regression on random Fourier features, calibrated to probabilities.

Each document is described by statistics of its characters and words. Random
Fourier features approximate a Gaussian kernel over them, so a linear fit
learns curved boundaries. The fit needs only sums over rows (the normal
equations), which partitions add up for themselves. The rows are in two
halves: each half is scored by a model of the other, and an isotonic curve
through these honest scores turns the final model's scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcast.llm.tables import stored
from cellcast.llm.words import hash_words, mix, slices, text_buffer

# Labelled rows used for the fit at most; which ones depends on a hash of the id only.
FIT_ROWS = 50_000
FOURIER = 256
RIDGE = 1e-3
BINS = 512

_KINDS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n", b".,;:?", b"!", b"|", b"#$%&*", b"<>{}[]()@^~=+_/\\\"'-"]
_KIND = np.zeros(256, np.int64)
for _i, _chars in enumerate(_KINDS):
    _KIND[list(_chars)] = _i + 1
_KIND[128:] = len(_KINDS) + 1
FEATURES = len(_KINDS) + 6


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics per text; all zero for null and empty texts."""
    n, kinds = len(texts), len(_KINDS) + 2
    data, offsets = text_buffer(texts)
    length = np.diff(offsets)
    row = np.repeat(np.arange(n), length)
    shares = np.bincount(row * kinds + _KIND[data], minlength=n * kinds).reshape(n, kinds) / np.maximum(length, 1)[:, None]
    words = hash_words(texts, fold=True)
    count = np.diff(words.first)
    per_word = 1 / np.maximum(count, 1)
    same = np.flatnonzero((words.hash[1:] == words.hash[:-1]) & (words.row[1:] == words.row[:-1]))
    own = np.unique(words.hash ^ mix(words.row.astype(np.uint64)), return_index=True)[1]
    return np.column_stack([
        np.sqrt(shares[:, 1:]),
        np.log1p(count),
        np.bincount(words.row, words.end - words.start, n) * per_word / 10,
        np.bincount(words.row[same], minlength=n) * per_word,
        np.bincount(words.row[own], minlength=n) * per_word,
        np.log1p(shares[:, 4] * length),
    ]).astype(np.float32)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        rows = text_statistics(batch.column("text"))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array([x.tobytes() for x in rows], pa.binary())], ["id", "statistics"])


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(batch.column("statistics").to_pylist()), np.float32).reshape(-1, FEATURES).astype(float)


@dataclass
class Basis:
    """Standardised statistics and the random directions and phases of the Fourier features."""

    mean: np.ndarray
    spread: np.ndarray
    seed: int = 7

    def features(self, rows: np.ndarray) -> np.ndarray:
        draw = np.random.default_rng(self.seed)
        z = np.clip((rows - self.mean) / self.spread, -8, 8)
        angles = z @ draw.normal(0, 1 / np.sqrt(FEATURES), (FEATURES, FOURIER)) + draw.uniform(0, 2 * np.pi, FOURIER)
        return np.column_stack([np.ones(len(rows)), z, np.cos(angles) * np.sqrt(2 / FOURIER)])


def _sums(basis: Basis) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A partition's normal equations for each half of its rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = 2 + FEATURES + FOURIER
        total = np.zeros((2, size, size))
        for batch in batches:
            x = np.column_stack([basis.features(_matrix(batch)), batch.column("label").to_numpy()])
            half = batch.column("half").to_numpy()
            for h in (0, 1):
                total[h] += x[half == h].T @ x[half == h]
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])
    return run


def _solve(sums: np.ndarray) -> np.ndarray:
    a, b, n = sums[:-1, :-1], sums[:-1, -1], max(sums[0, 0], 1)
    return np.linalg.solve(a + RIDGE * n * np.eye(len(a)), b)


def isotonic(score: np.ndarray, label_sum: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The rising step values nearest to the mean labels at rising scores (pool adjacent violators)."""
    blocks: list[list[float]] = []
    for s, c in zip(label_sum, count, strict=True):
        blocks.append([s, c, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            s2, c2, n2 = blocks.pop()
            blocks[-1] = [blocks[-1][0] + s2, blocks[-1][1] + c2, blocks[-1][2] + n2]
    return np.repeat([s / c for s, c, _ in blocks], [int(n) for *_, n in blocks])


def quality_scores(docs: DataFrame, labels: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                   label_column: str = "quality") -> DataFrame:
    """One row per document: id_column, held_out, score (0 to 1) and predicted (1 if score >= 0.5).

    The model learns label 1 against 0 from ``labels`` rows that are not held
    out; held out are ids whose CRC-32, as text, leaves remainder 1 when
    divided by 3. Rows with a null label or id teach nothing. Inputs are
    statistics of the text only; null and empty texts get the score of a text
    without characters. Without labels of both kinds, all scores are the mean
    label, or 0.5 without any.
    """
    described = stored(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
                       .mapInArrow(_describe, f"id {docs.schema[id_column].dataType.simpleString()}, statistics binary"))
    code = F.crc32(F.col("id").cast("string").cast("binary"))
    known = (labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("double").alias("label"))
             .where(F.col("label").isNotNull() & (code % 3 != 1)).dropDuplicates(["id"]))
    order = F.xxhash64("id", F.lit(3))
    rows = stored(described.join(known, "id").select("id", "statistics", "label", F.pmod(order, F.lit(2)).alias("half"))
                  .orderBy(order).limit(FIT_ROWS).repartition(8, "id"))
    count, mean = rows.agg(F.count("*"), F.avg("label")).first()
    model = None
    if count and 0 < mean < 1:
        values = np.concatenate([_matrix(b) for b in rows.select("statistics").toArrow().to_batches()])
        basis = Basis(values.mean(0), values.std(0) + 1e-3)
        size = 2 + FEATURES + FOURIER
        halves = sum(np.frombuffer(r.sums).reshape(2, size, size)
                     for r in rows.mapInArrow(_sums(basis), "sums binary").toLocalIterator())
        other = [_solve(halves[1]), _solve(halves[0])]

        def honest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x, half = basis.features(_matrix(batch)), batch.column("half").to_numpy()
                score = np.where(half == 0, x @ other[0], x @ other[1])
                place = np.clip((score + 0.5) / 2 * BINS, 0, BINS - 1).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(place), batch.column("label")], ["bin", "label"])

        bins = np.array([tuple(r) for r in rows.mapInArrow(honest, "bin long, label double").groupBy("bin")
                        .agg(F.sum("label"), F.count("*")).orderBy("bin").collect()], float)
        curve = isotonic(bins[:, 0], bins[:, 1] + mean, bins[:, 2] + 1)
        model = _solve(halves[0] + halves[1]), (bins[:, 0] + 0.5) / BINS * 2 - 0.5, curve
    constant = 0.5 if mean is None else mean

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = np.full(batch.num_rows, constant, float)
            if model and batch.num_rows:
                out = np.interp(basis.features(_matrix(batch)) @ model[0], model[1], model[2])
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(np.clip(out, 0, 1))], ["id", "score"])

    scored = described.mapInArrow(score, f"id {docs.schema[id_column].dataType.simpleString()}, score double")
    return scored.select(F.col("id").alias(id_column), F.coalesce(code % 3 == 1, F.lit(False)).alias("held_out"),
                         "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
