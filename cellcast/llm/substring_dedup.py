"""Removal of passages that stand elsewhere too, by hashes of word blocks.

Every run of ``length`` consecutive words in the corpus is a block. Blocks with
equal hashes are joined, and neighbouring blocks that stand elsewhere too, not
necessarily at the same place, make up a passage. Passages are therefore exact
to the word, at their ends too, and what they cover is duplicate text.

Indexing every block would move many times the corpus. Each block is therefore
first represented by its rarest-looking short phrase (the smallest hash of the
12-word phrases in it), which equal blocks share. Only blocks whose phrase
occurs twice take part in the exact comparison. A block that occurs many times
in one slice of the input is sent on once, so a passage that a third of all
documents share loads no single task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcast.llm.tables import row_key
from cellcast.llm.words import Words, hash_words, mix, slices

# Size of the filter of repeated phrases, sent to every task (16 MB). More bits only save shuffled rows.
FILTER_BITS = 1 << 27
_BITS_PER_ROW = 32_768


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The smallest or largest of each ``width`` neighbours, doubling the width step by step."""
    have, out = 1, values
    while have < width:
        step = min(have, width - have)
        out = pick(out[:-step], out[step:])
        have += step
    return out


class _Blocks:
    """The blocks of ``length`` words in a slice of texts and the phrases that represent them."""

    def __init__(self, texts: pa.Array, length: int) -> None:
        self.phrase = max(1, length // 3 + 1)
        self.words: Words = hash_words(texts, fold=False)
        self.at, self.hash = self.words.ngrams(length)
        spread = length - self.phrase + 1
        row = self.words.row
        self.words.row = np.zeros_like(row)
        _, phrases = self.words.ngrams(self.phrase)
        self.words.row = row
        self.phrases, self.spread = phrases, spread
        self.least = _slide(phrases, spread, np.minimum)[self.at] if len(self.at) else phrases[:0]

    def chosen(self) -> np.ndarray:
        """Hashes of the phrases that represent a block, one for each place."""
        if not len(self.at):
            return self.phrases[:0]
        top = np.zeros(len(self.phrases) + self.spread - 1, np.uint64)
        top[self.at + self.spread - 1] = self.least
        return self.phrases[_slide(top, self.spread, np.maximum) == self.phrases]


def _phrases(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            phrase, places = np.unique(_Blocks(batch.column("text"), length).chosen(), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(phrase.view(np.int64)), pa.array(places)], ["phrase", "places"])
    return run


def _candidates(length: int, bits: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One row per distinct candidate block of a slice, and the stretches that are known to repeat within it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            blocks = _Blocks(batch.column("text"), length)
            place = blocks.least % np.uint64(len(bits) * 8)
            maybe = (bits[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
            at, hashes = blocks.at[maybe], blocks.hash[maybe]
            _, first, code, count = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
            twice = at[count[code] > 1]
            row = blocks.words.row
            cuts = np.flatnonzero((np.diff(twice) != 1) | (row[twice[1:]] != row[twice[:-1]])) + 1
            start = twice[np.concatenate([[0], cuts]).astype(int)] if len(twice) else twice
            end = twice[np.concatenate([cuts, [len(twice)]]).astype(int) - 1] if len(twice) else twice
            words = np.concatenate([at[first], start])
            # A known stretch needs no partner: its hash only spreads it over the partitions.
            spread = mix(start.astype(np.uint64) ^ mix(batch.column("row").to_numpy()[row[start]].view(np.uint64)))
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([hashes[first], spread]).view(np.int64)),
                batch.column("row").take(pa.array(row[words])),
                pa.array((words - blocks.words.first[row[words]]).astype(np.int32)),
                pa.array(np.concatenate([-(count > 1).astype(np.int32), end - start + 1]).astype(np.int32)),
            ], ["block", "row", "word", "blocks"])
    return run


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of a sorted stream whose block another row shares, and all known stretches.

    ``blocks`` is positive for known stretches, 0 for a block seen once in its
    slice and -1 for one seen there before; the latter's places are known
    stretches already. Only the last row of a batch is held back.
    """
    held, joined = None, False

    def out(batch: pa.RecordBatch, keep: np.ndarray) -> pa.RecordBatch:
        some = batch.filter(pa.array(keep))
        n = np.maximum(some.column("blocks").to_numpy(), 1).astype(np.int32)
        return pa.RecordBatch.from_arrays([some.column("row"), some.column("word"), pa.array(n)], ["row", "word", "blocks"])

    for batch in batches:
        if not batch.num_rows:
            continue
        if held is not None:
            batch = pa.concat_batches([held, batch])
        key, known = batch.column("block").to_numpy(), batch.column("blocks").to_numpy() > 0
        same = key[1:] == key[:-1]
        keep = np.append(same, False) | np.append(joined, same) | known
        keep &= batch.column("blocks").to_numpy() >= 0
        yield out(batch.slice(0, batch.num_rows - 1), keep[:-1])
        held, joined = batch.slice(batch.num_rows - 1), bool(same[-1]) if len(same) else joined
    if held is not None:
        n = held.column("blocks")[0].as_py()
        yield out(held, np.array([n > 0 or (n == 0 and joined)]))


def _cut(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            text, total, removed = [], [], []
            for body, spans in zip(batch.column("text"), batch.column("spans"), strict=True):
                words = (body.as_py() or "").encode().split()
                gone = 0
                total.append(len(words))
                if spans.is_valid:
                    own = spans.values
                    start = own.field("word").to_numpy()
                    steps = np.zeros(len(words) + 1, np.int64)
                    np.add.at(steps, start, 1)
                    np.add.at(steps, start + own.field("blocks").to_numpy() + length - 1, -1)
                    stays = np.cumsum(steps[:-1]) == 0
                    gone = len(words) - int(stays.sum())
                    words = compress(words, stays)
                text.append(b" ".join(words).decode())
                removed.append(gone)
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(text, pa.string())],
                ["id", "n_words", "n_removed", "kept"])
    return run


def drop_repeated_passages(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                           length: int = 35) -> DataFrame:
    """(id_column, n_words, n_removed, kept) of every document.

    A word goes if ``length`` consecutive words of its document, it among them,
    also start at any other place, be it in the same document. All places are
    judged on the texts as given, so every occurrence goes. Words are runs of
    characters other than ASCII white space; ``kept`` joins those that stay by
    one space. Null and empty texts have no words. Rows that repeat an id and a
    text are further places of that text.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).withColumn("row", row_key("id", "text"))
    place = F.pmod(F.col("phrase"), F.lit(FILTER_BITS)) + 1
    repeated = (rows.select("text").mapInArrow(_phrases(length), "phrase long, places long")
                .groupBy("phrase").agg(F.sum("places").alias("places")).where("places > 1")
                .groupBy(F.bitmap_bucket_number(place).alias("part"))
                .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")))
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for part in repeated.toLocalIterator():
        at = (part.part - 1) * _BITS_PER_ROW // 8
        bits[at:at + len(part.bits)] = np.frombuffer(part.bits, np.uint8)
    spans = (rows.select("row", "text").mapInArrow(_candidates(length, bits), "block long, row long, word int, blocks int")
             .repartition("block").sortWithinPartitions("block")
             .mapInArrow(_repeated, "row long, word int, blocks int")
             .groupBy("row").agg(F.collect_list(F.struct("word", "blocks")).alias("spans")))
    kind = docs.schema[id_column].dataType.simpleString()
    return (rows.join(spans.hint("shuffle_hash"), "row", "left")
            .select("id", "text", "spans")
            .mapInArrow(_cut(length), f"id {kind}, n_words long, n_removed long, kept string")
            .withColumnRenamed("id", id_column))
