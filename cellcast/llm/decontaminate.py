"""Benchmark passages in documents, found by latent semantic retrieval.

Benchmark texts are cut into passages and weighted by TF-IDF, with word
frequencies counted over all documents. An index of each passage's rarest words
finds the windows of documents that may hold it, so that a passage costs next to
nothing where its words don't occur. A singular value decomposition gives
each group of passages a small latent space, with room for the directions of
them all however many groups there are. Windows that point in a passage's
direction there, or stand where all of its words do, are compared with it word
by word: a match is a longest common subsequence that covers most of the
passage, or a looser one that also holds the item's answer. Reordered, padded
and partly reworded passages are found as well as exact ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcast.llm.words import PUNCTUATION, Vocabulary, hash_words, slices

PASSAGE = 64
WINDOW, STEP = 64, 16
# Passages that share a latent space and whose words are counted side by side: bounds both tables.
GROUP = 192
# Benchmark rows handled at once: bounds what is sent to every task. More rows take more passes.
BLOCK_ITEMS = 20_000
# Words in a larger share of the documents than this say nothing about a passage, unless it has few others.
COMMON = 0.1
# Different words that a passage and the text around it have in common at least, if the passage has as many.
LEAST_SHARED = 5
# The steps around a window in which a passage may stand that the window meets.
BEFORE, AFTER = PASSAGE // STEP, (WINDOW + PASSAGE) // STEP - 1
# Words found in passages, and pairs of windows and passages, that a task holds at once.
MOST_HITS, MOST_PAIRS = 2_000_000, 8_192


def _passages(texts: list[str], answers: list[str | None]) -> tuple[list[int], list[np.ndarray], list[np.ndarray]]:
    """(item, word hashes, answer's word hashes) of each passage; long items have overlapping ones."""
    words = hash_words(pa.array(texts, pa.string()), True, PUNCTUATION)
    said = hash_words(pa.array(answers, pa.string()), True, PUNCTUATION)
    item, passages, answer = [], [], []
    for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
        for at in range(a, max(a + 1, b - PASSAGE // 2), PASSAGE // 2):
            if b > a:
                item.append(i)
                passages.append(words.hash[at:min(at + PASSAGE, b)])
                answer.append(said.hash[said.first[i]:said.first[i + 1]])
    return item, passages, answer


def _frequencies(known: Vocabulary) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The number of a partition's documents that hold each known word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros(len(known.hashes), np.int64)
        for batch in slices(batches, "text"):
            words = hash_words(batch.column("text"), True, PUNCTUATION)
            at, code = known.find(words.hash)
            pairs = np.unique(words.row[at] * len(count) + code)
            count += np.bincount(pairs % len(count), minlength=len(count))
        full = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(count[full])], ["word", "documents"])
    return run


def latent_space(passages: np.ndarray) -> np.ndarray:
    """The left singular vectors of weighted passages (a row each), divided by their singular values.

    The passages' products with a text, times this, are the text's place in
    the space that they span.
    """
    squares, vectors = np.linalg.eigh(passages @ passages.T)
    kept = squares > squares[-1] * 1e-9
    return vectors[:, kept] / np.sqrt(squares[kept])


def _space(matrix: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The latent space of a group of passages, given as (words, weights), and each one's direction in it."""
    words, word = np.unique(np.concatenate([c for c, _ in matrix]), return_inverse=True)
    table = np.zeros((len(matrix), len(words)))
    table[np.repeat(np.arange(len(matrix)), [len(c) for c, _ in matrix]), word] = np.concatenate([w for _, w in matrix])
    axes = latent_space(table)
    return axes.astype(np.float32), _directions(table @ table.T @ axes)


def _directions(places: np.ndarray) -> np.ndarray:
    return (places / np.maximum(np.linalg.norm(places, axis=1), 1e-9)[:, None]).astype(np.float32)


def _stretches(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(which stretch, place) of every place in the stretches [start, end)."""
    size = np.maximum(end - start, 0)
    which = np.repeat(np.arange(len(size)), size)
    return which, np.arange(len(which)) - (np.cumsum(size) - size)[which] + start[which]


class Postings:
    """The passages that hold each word, with the word's weight there."""

    def __init__(self, matrix: list[tuple[np.ndarray, np.ndarray]]) -> None:
        self.passages = len(matrix)
        keys = np.concatenate([c * self.passages + i for i, (c, _) in enumerate(matrix)])
        order = np.argsort(keys)
        self.keys, self.weights = keys[order], np.concatenate([w for _, w in matrix])[order]

    def find(self, words: np.ndarray, first: int, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(index in ``words``, passage, weight) of each word's passages from ``first`` up to ``end``."""
        start = words * self.passages
        which, at = _stretches(np.searchsorted(self.keys, start + first), np.searchsorted(self.keys, start + min(end, self.passages)))
        return which, self.keys[at] - start[which], self.weights[at]

    def hold(self, words: np.ndarray, passages: np.ndarray) -> np.ndarray:
        keys = words * self.passages + passages
        return self.keys[np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)] == keys


def common_subsequence(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence of two hash arrays, a bit per element of ``a``."""
    places: dict[int, int] = {}
    for i, x in enumerate(a.tolist()):
        places[x] = places.get(x, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for y in b.tolist():
        match = row & places.get(y, 0)
        row = ((row + match) | (row - match)) & full
    return len(a) - row.bit_count()


@dataclass
class Index:
    """Passages by their words: the rarest ones find a passage, of which ``least`` must stand near each other.

    ``needed`` of all its different words (``whole``) must stand there as well,
    ``amount`` times together; ``spaces`` are the latent spaces of each GROUP of
    passages.
    """

    rarest: Postings
    least: np.ndarray
    words: Postings
    needed: np.ndarray
    whole: np.ndarray
    amount: np.ndarray
    spaces: list[tuple[np.ndarray, np.ndarray]]

    def candidates(self, word: np.ndarray, step: np.ndarray, steps: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(window, passage) pairs that share enough of the passage's rarest words, some passages at a time."""
        found = np.searchsorted(self.rarest.keys, (word + 1) * self.rarest.passages) - np.searchsorted(self.rarest.keys, word * self.rarest.passages)
        word, step = word[found > 0], step[found > 0]
        width = max(1, self.rarest.passages * MOST_HITS // max(int(found.sum()), MOST_HITS))
        for first in range(0, self.rarest.passages, width):
            which, passage, _ = self.rarest.find(word, first, first + width)
            order = np.lexsort((which, passage))
            passage, at = passage[order], step[which[order]]
            last = np.arange(len(at)) + self.least[passage] - 1
            own = np.flatnonzero(last < len(at))
            own = own[(passage[last[own]] == passage[own]) & (at[last[own]] - at[own] <= BEFORE + AFTER)]
            # The windows whose surroundings hold all of these words.
            which, window = _stretches(np.maximum(at[last[own]] - AFTER, 0), np.minimum(at[own] + BEFORE + 1, steps))
            pairs = np.unique(passage[own][which] * steps + window)
            for part in range(0, len(pairs), MOST_PAIRS):
                yield pairs[part:part + MOST_PAIRS] % steps, pairs[part:part + MOST_PAIRS] // steps

    def close(self, word: np.ndarray, step: np.ndarray, idf: np.ndarray, window: np.ndarray, passage: np.ndarray, cosine: float) -> np.ndarray:
        """The pairs that hold enough different words of the passage, and as many words as it has or its direction; fullest first."""
        which, at = _stretches(np.searchsorted(step, window - BEFORE), np.searchsorted(step, window + AFTER + 1))
        own = self.words.hold(word[at], passage[which])
        amount, words = np.bincount(which[own], minlength=len(window)), int(word.max(initial=0)) + 1
        held = np.bincount(np.unique(which[own] * words + word[at[own]]) // words, minlength=len(window))
        enough = (amount >= self.amount[passage]) & (held >= self.needed[passage])
        close = enough & (amount >= self.whole[passage])
        asked = np.flatnonzero(enough & ~close)
        for g in np.unique(passage[asked] // GROUP):
            own = asked[passage[asked] // GROUP == g]
            axes, targets = self.spaces[g]
            windows, back = np.unique(window[own], return_inverse=True)
            which, at = _stretches(np.searchsorted(step, windows), np.searchsorted(step, windows + WINDOW // STEP))
            each, other, weight = self.words.find(word[at], g * GROUP, (g + 1) * GROUP)
            products = np.bincount(which[each] * len(targets) + other - g * GROUP, weight * idf[word[at[each]]], len(windows) * len(targets))
            places = _directions(products.reshape(-1, len(targets)) @ axes)
            close[own] = (places[back] * targets[passage[own] - g * GROUP]).sum(1) >= cosine
        close = np.flatnonzero(close)
        return close[np.argsort(-held[close], kind="stable")]


def _search(known: Vocabulary, idf: np.ndarray, index: Index, items: list, passages: list[np.ndarray],
            answers: list[np.ndarray], cosine: float, covered: float, answered: float,
            ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = hash_words(batch.column("text"), True, PUNCTUATION)
            at, code = known.find(words.hash)
            # Steps of words within a text, numbered over the batch; a window is WINDOW // STEP of them.
            steps = np.diff(words.first) // STEP + WINDOW // STEP
            base = np.concatenate([[0], np.cumsum(steps)])
            place = base[words.row[at]] + (at - words.first[words.row[at]]) // STEP
            found: dict[tuple[int, int], float] = {}
            for window, passage in index.candidates(code, place, int(base[-1])):
                close = index.close(code, place, idf, window, passage, cosine)
                window, passage = window[close], passage[close]
                row = np.searchsorted(base, window, side="right") - 1
                for w, p, r in zip(window.tolist(), passage.tolist(), row.tolist(), strict=True):
                    if found.get((r, p)) == 1:
                        continue
                    start = words.first[r] + (w - base[r]) * STEP
                    text = words.hash[max(words.first[r], start - PASSAGE):min(words.first[r + 1], start + WINDOW + PASSAGE)]
                    share = common_subsequence(passages[p], text) / len(passages[p])
                    holds = len(answers[p]) and np.isin(answers[p], text).all()
                    if share >= covered or (holds and share >= answered):
                        found[r, p] = max(found.get((r, p), 0), share)
            ids, pairs = batch.column("id"), list(found)
            yield pa.RecordBatch.from_arrays([
                ids.take(pa.array([r for r, _ in pairs], pa.int64())), pa.array([items[p] for _, p in pairs], pa.int64()),
                pa.array([found[x] for x in pairs], pa.float64())], ["id", "item", "covered"])
    return run


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                      item_column: str = "item_id", item_text: str = "text", answer_column: str | None = None,
                      cosine: float = 0.4, covered: float = 0.75, answered: float = 0.5) -> DataFrame:
    """(id_column, item_column, covered) for each benchmark item found in a document.

    ``covered`` is the share of a passage of the item (64 words at most) that
    stands in the document in order, at best. A match needs ``covered`` of the
    passage, or ``answered`` of it if all words of the item's answer stand
    there too. Case of A-Z and ASCII punctuation make no difference. Null and
    empty texts match nothing; documents without a match have no row; repeated
    rows count once.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("text is not null")
    answer = F.col(answer_column) if answer_column else F.lit(None)
    items = (benchmark.select(F.col(item_column).cast("long").alias("item"), F.col(item_text).alias("text"),
                              answer.cast("string").alias("answer")).where("text is not null"))
    n_docs, found = rows.count(), None
    blocks = max(1, -(-items.count() // BLOCK_ITEMS))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).orderBy("item", "text").collect()
        owner, passages, answers = _passages([r.text for r in part], [r.answer for r in part])
        if not passages:
            continue
        known = Vocabulary(np.concatenate(passages))
        documents = np.zeros(len(known.hashes))
        for r in rows.select("text").mapInArrow(_frequencies(known), "word long, documents long") \
                .groupBy("word").agg(F.sum("documents").alias("n")).toLocalIterator():
            documents[r.word] = r.n
        idf = np.log((n_docs + 1) / (documents + 1)) + 0.1
        telling = documents <= max(COMMON * n_docs, 2)
        matrix, needed, amount, rarest = [], [], [], []
        for words, said in zip(passages, answers, strict=True):
            code, count = np.unique(known.find(words)[1], return_counts=True)
            spare = int((1 - (min(answered, covered) if len(said) else covered)) * len(words))
            # The rarest words, and always enough that some must stand in any match.
            use = np.argsort(-idf[code], kind="stable")[:max(int(telling[code].sum()), spare + LEAST_SHARED)]
            matrix.append((code[use], idf[code[use]] * count[use]))
            needed.append(max(1, len(use) - spare))
            amount.append(int(count[use].sum()) - spare)
            # A match lacks ``spare`` of these at most.
            use = use[:spare + LEAST_SHARED]
            rarest.append((code[use], idf[code[use]]))
        least = np.minimum(needed, LEAST_SHARED)
        index = Index(Postings(rarest), least, Postings(matrix), np.array(needed), np.array([len(c) for c, _ in matrix]), np.array(amount),
                      [_space(matrix[at:at + GROUP]) for at in range(0, len(matrix), GROUP)])
        hits = rows.mapInArrow(_search(known, idf, index, [part[i].item for i in owner], passages, answers,
                                       cosine, covered, answered), "id long, item long, covered double")
        found = hits if found is None else found.union(hits)
    if found is None:
        found = spark.createDataFrame([], "id long, item long, covered double")
    return (found.groupBy("id", "item").agg(F.max("covered").alias("covered"))
            .select(F.col("id").alias(id_column), F.col("item").alias(item_column), "covered"))
