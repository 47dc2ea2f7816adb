"""Licence texts in documents, by patience alignment.

A stretch of a document is aligned with a template on the words that are
unique in both: the longest run of them that rises in both texts anchors the
alignment, and the gaps between anchors are aligned in the same way. The share
of the template's words that find a partner is its coverage. Only stretches
that hold enough of a template's words to reach the wanted coverage are
aligned, which leaves no match out.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcast.llm.words import PUNCTUATION, Vocabulary, hash_words, slices


def longest_rise(values: Sequence[int]) -> list[int]:
    """Places of a longest strictly increasing subsequence."""
    tops: list[int] = []
    top_at: list[int] = []
    before: list[int] = []
    for i, value in enumerate(values):
        pile = bisect_left(tops, value)
        before.append(top_at[pile - 1] if pile else -1)
        tops[pile:pile + 1], top_at[pile:pile + 1] = [value], [i]
    out, at = [], top_at[-1] if top_at else -1
    while at >= 0:
        out.append(at)
        at = before[at]
    return out[::-1]


def align(text: Sequence[int], template: Sequence[int]) -> list[tuple[int, int]]:
    """Pairs of places with equal words, rising in both sequences."""
    pairs, gaps = [], [(0, len(text), 0, len(template))]
    while gaps:
        a, a_end, b, b_end = gaps.pop()
        # Equal ends need no anchor.
        while a < a_end and b < b_end and text[a] == template[b]:
            pairs.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and text[a_end - 1] == template[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            pairs.append((a_end, b_end))
        if a == a_end or b == b_end:
            continue
        mine, its = Counter(text[a:a_end]), Counter(template[b:b_end])
        place = {template[j]: j for j in range(b, b_end) if its[template[j]] == 1}
        shared = [(i, place[text[i]]) for i in range(a, a_end) if mine[text[i]] == 1 and text[i] in place]
        anchors = [shared[k] for k in longest_rise([j for _, j in shared])]
        if anchors:
            pairs += anchors
            edges = [(a - 1, b - 1), *anchors, (a_end, b_end)]
            gaps += [(i + 1, i2, j + 1, j2) for (i, j), (i2, j2) in zip(edges, edges[1:], strict=False)]
    return sorted(pairs)


def _overlaps(codes: np.ndarray, last: np.ndarray, starts: np.ndarray, times: np.ndarray) -> np.ndarray:
    """How many words each stretch [start, last[start]) of ``codes`` shares with a template, repeats counted.

    ``times`` is how often the template has each word. Moves one stretch along the text.
    """
    out: list[int] = []
    if len(starts):
        words, ends, most = codes.tolist(), last.tolist(), times.tolist()
        held, lo, hi, shared = [0] * len(most), 0, 0, 0
        for start in starts.tolist():
            while lo < min(start, hi):
                held[words[lo]] -= 1
                shared -= held[words[lo]] < most[words[lo]]
                lo += 1
            if hi < start:
                lo = hi = start
            while hi < ends[start]:
                shared += held[words[hi]] < most[words[hi]]
                held[words[hi]] += 1
                hi += 1
            out.append(shared)
    return np.array(out, np.int64)


def _best_first(text: np.ndarray, template: list[int], need: int, starts: list[int], ends: list[int],
                shared: list[int]) -> list[tuple[int, int, int]]:
    """(aligned words, start, end) of every match that overlaps no better one.

    Stretch i is text[starts[i]:ends[i]] and can't align more than ``shared[i]``
    words. A stretch that runs into a match found before it ends there.
    """
    found: list[tuple[int, int, int]] = []
    # Most words first; of equal ones those already aligned, then the latest.
    queue = [(-most, 1, -start, end, None) for start, end, most in zip(starts, ends, shared, strict=True)]
    heapify(queue)
    while queue:
        most, _, start, end, match = heappop(queue)
        most, start = -most, -start
        after = bisect_right(found, start, key=lambda m: m[1])
        if after and found[after - 1][2] > start:
            continue
        stop = min(end, found[after][1]) if after < len(found) else end
        if match and match[2] <= stop:
            found.insert(after, match)
        elif min(most, stop - start) < need:
            continue
        elif stop - start < most:
            heappush(queue, (start - stop, 1, -start, stop, None))
        else:
            pairs = align(text[start:stop].tolist(), template)
            if len(pairs) >= need:
                match = len(pairs), start + pairs[0][0], start + pairs[-1][0] + 1
                heappush(queue, (-len(pairs), 0, -start, stop, match))
    return found


def _scan(templates: Sequence[tuple[str, str]], covered: float, loose: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    words = hash_words(pa.array([t for _, t in templates], pa.string()), True, PUNCTUATION)
    bodies = [words.hash[a:b] for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
    known = Vocabulary(words.hash)
    counts = np.stack([np.bincount(known.find(body)[1], minlength=len(known.hashes)) for body in bodies])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            text = hash_words(batch.column("text"), True, PUNCTUATION)
            at, code = known.find(text.hash)
            out: list[tuple[int, str, float, int, int]] = []
            for (name, _), body, times in zip(templates, bodies, counts, strict=True):
                own = times > 0
                mine = at[own[code]]
                width, need = int(len(body) * loose) + 1, max(1, int(np.ceil(covered * len(body))))
                last = np.searchsorted(mine, np.minimum(mine + width, text.first[text.row[mine] + 1]))
                full = np.flatnonzero(last - np.arange(len(mine)) >= need)
                shared = _overlaps(code[own[code]], last, full, times)
                full, shared = full[shared >= need], shared[shared >= need]
                ends = np.minimum(mine[full] + width, text.first[text.row[mine[full]] + 1])
                for pairs, begin, end in _best_first(text.hash, body.tolist(), need, mine[full].tolist(), ends.tolist(), shared.tolist()):
                    row = int(text.row[begin])
                    first = int(text.first[row])
                    out.append((row, name, pairs / len(body), begin - first, end - first))
            rows = pa.array([x[0] for x in out], pa.int64())
            yield pa.RecordBatch.from_arrays([
                batch.column("id").take(rows), pa.array([x[1] for x in out], pa.string()), pa.array([x[2] for x in out], pa.float64()),
                pa.array([x[3] for x in out], pa.int64()), pa.array([x[4] for x in out], pa.int64())],
                ["id", "licence", "coverage", "start_word", "end_word"])
    return run


def licence_matches(docs: DataFrame, templates: Sequence[tuple[str, str]], *, id_column: str = "doc_id",
                    text_column: str = "text", covered: float = 0.8, loose: float = 1.25) -> DataFrame:
    """(id_column, licence, coverage, start_word, end_word) of every licence text found.

    ``templates`` are (licence, text). A match covers at least ``covered`` of a
    template's words, in order, within a stretch of ``loose`` times its length.
    Case of A-Z and ASCII punctuation make no difference; words are counted
    from 0, without regard to punctuation. A document has a row for each place
    of each template, and none if it has no match, as null and empty texts.
    Repeated rows repeat their matches.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    return (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
            .mapInArrow(_scan(templates, covered, loose),
                        f"id {kind}, licence string, coverage double, start_word long, end_word long")
            .withColumnRenamed("id", id_column))
