"""Periodic runs: stretches of words that repeat the same few words over and over.

A run with period q is a pair of equal stretches that start q words apart and
can't be extended to either side: a maximal pair. All repeated stretches of a
text form a tree of intervals in its sorted suffixes, by the length of what
the suffixes share. The intervals are visited bottom-up. Each keeps the places
of its stretch in text order, with the word to the left of each as its class;
places from different intervals below it whose classes differ are maximal pairs.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcast.llm.words import hash_words, slices

Batches = Iterator[pa.RecordBatch]
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def sorted_suffixes(codes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of several texts in order, and how many words each shares with the one before.

    ``codes`` are the words of all texts, ``text`` the text of each. Suffixes of
    different texts share nothing. The known order by the first h words gives
    the order by the first 2h, until no two suffixes are alike.
    """
    n, place = len(codes), np.arange(len(codes))
    end = np.searchsorted(text, text, side="right")
    levels = [np.unique(text * (codes.max() + 1) + codes, return_inverse=True)[1].astype(np.int32)]
    while levels[-1].max() < n - 1:
        after = place + (1 << (len(levels) - 1))
        follows = np.where(after < end, levels[-1][np.minimum(after, n - 1)] + 1, 0)
        levels.append(np.unique(levels[-1] * np.int64(n + 1) + follows, return_inverse=True)[1].astype(np.int32))
    order = np.argsort(levels[-1])
    a, b, shared = order[:-1].copy(), order[1:].copy(), np.zeros(n, np.int64)
    for level in range(len(levels) - 1, -1, -1):
        within = np.maximum(a, b) < n
        same = within & (levels[level][np.minimum(a, n - 1)] == levels[level][np.minimum(b, n - 1)])
        for at in (a, b, shared[1:]):
            at[same] += 1 << level
    return order, shared


def least_shared(least: int, exponent: int) -> int:
    """How many words two stretches one period apart share at least in a run of any period."""
    return min(max(least, exponent * period) - period for period in range(1, least + 1))


def _meet(big: list[int], small: list[int], left: np.ndarray, shared: int, least: int, exponent: int,
          found: dict[tuple[int, int], int]) -> list[int]:
    """All places of two intervals in text order; the runs that they make as maximal pairs are noted in ``found``.

    Only neighbours in text order can be one period apart, and a run's shortest period counts.
    """
    if len(big) < len(small):
        big, small = small, big
    widest = shared // (exponent - 1)
    after = [bisect_left(big, place) for place in small]
    for place, at in zip(small, after, strict=True):
        for other in big[max(0, at - 1):at + 1]:
            first, period = min(place, other), abs(place - other)
            if period <= widest and shared + period >= least and left[place] != left[other]:
                run = first, shared + period
                found[run] = min(period, found.get(run, period))
    for place in small:
        insort(big, place)
    return big


def maximal_runs(codes: np.ndarray, text: np.ndarray, least: int, exponent: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of at least ``least`` words and ``exponent`` periods, in order.

    Arguments are as for sorted_suffixes(); a start counts the words of all texts.
    """
    order, shared = sorted_suffixes(codes, text)
    # The first word of a text has a class of its own.
    opens = np.flatnonzero(np.diff(text, prepend=-1))
    left = np.concatenate([[0], codes[:-1]])
    left[opens] = -1 - np.arange(len(opens))
    # Suffixes that share too little for any period make no run.
    deep = shared >= least_shared(least, exponent)
    bounds = np.flatnonzero(np.diff(deep, prepend=False, append=False))
    found: dict[tuple[int, int], int] = {}
    for first, end in zip(bounds[::2], bounds[1::2], strict=True):
        # Intervals to the left that are still open, each with what it shares with the next one.
        open_ones: list[tuple[int, list[int]]] = []
        places = [int(order[first - 1])]
        for suffix, common in zip([*order[first:end].tolist(), -1], [*shared[first:end].tolist(), 0], strict=True):
            while open_ones and open_ones[-1][0] >= common:
                depth, before = open_ones.pop()
                places = _meet(before, places, left, depth, least, exponent, found)
            open_ones.append((common, places))
            places = [suffix]
    return sorted((start, length, period) for (start, length), period in found.items())


def _collapse(least: int, exponent: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in slices(batches, "text"):
            words = hash_words(batch.column("text"), False)
            runs: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            # Most texts repeat no stretch that is long enough, and need no tree.
            at, phrase = words.ngrams(least_shared(least, exponent))
            by_phrase = np.lexsort([phrase, words.row[at]])
            row, phrase = words.row[at][by_phrase], phrase[by_phrase]
            again = np.zeros(batch.num_rows, bool)
            again[row[1:][(row[1:] == row[:-1]) & (phrase[1:] == phrase[:-1])]] = True
            mine = np.flatnonzero(again[words.row])
            if len(mine):
                codes = np.unique(words.hash[mine], return_inverse=True)[1]
                for start, length, period in maximal_runs(codes, words.row[mine], least, exponent):
                    place = mine[start]
                    row = words.row[place]
                    runs[row].append({"start": int(place - words.first[row]), "length": length, "period": period})
            kept = []
            for text, own in zip(batch.column("text"), runs, strict=True):
                body = (text.as_py() or "").encode().split()
                stays = np.ones(len(body), bool)
                for one in own:
                    stays[one["start"] + one["period"]:one["start"] + one["length"]] = False
                kept.append(b" ".join(compress(body, stays) if own else body).decode())
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array(runs, _RUNS), pa.array(kept, pa.string())], ["id", "runs", "collapsed"])
    return run


def collapse_runs(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", least: int = 6,
                  exponent: int = 4) -> DataFrame:
    """(id_column, runs, collapsed) of every document.

    A run is a stretch of ``least`` or more words, and of ``exponent`` or more
    times its smallest period, that no neighbouring word extends. ``runs`` has
    the start (the number of its first word, from 0), length and period of each,
    by start and period. ``collapsed`` are the words outside runs and the first
    period of each, joined by one space; a word that any run repeats goes. Words
    are runs of characters other than ASCII white space. Null and empty texts
    have none, and repeated rows give repeated results.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    return (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
            .mapInArrow(_collapse(least, exponent),
                        f"id {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string")
            .withColumnRenamed("id", id_column))
