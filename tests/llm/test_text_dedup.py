"""Near duplicates, shared lines and repeated passages against brute-force versions."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cellcast.llm import near_duplicates
from cellcast.llm.line_dedup import drop_common_lines
from cellcast.llm.near_duplicates import near_duplicate_classes
from cellcast.llm.substring_dedup import drop_repeated_passages

SCHEMA = "doc_id long, text string, row string, id string, size int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def frame(spark, rows):
    """Documents with extra columns whose names the operators use for themselves."""
    return spark.createDataFrame([(i, t, "x", "y", 1) for i, t in rows], SCHEMA).repartition(3)


def made_up_texts(seed=1):
    """Random words, edited copies of them, and odd rows."""
    draw = random.Random(seed)
    word = lambda: f"w{draw.randrange(3000)}"
    rows, n = [], 0
    for _ in range(12):
        text = [word() for _ in range(draw.randrange(30, 90))]
        for edits in (0, 0, 1, 2, 4, 9):
            copy = list(text)
            for _ in range(edits):
                copy[draw.randrange(len(copy))] = word()
            rows.append((n, " ".join(copy)))
            n += 1
    rows += [(n, None), (n + 1, ""), (n + 2, " \n\t"), (n + 3, "two words"), (n + 4, "Two  WORDS"), (n + 5, "é è"),
             (n + 6, "long " * 40_000), (3, rows[3][1])]
    draw.shuffle(rows)
    return rows


def near_classes(rows, n, percent):
    sets = {}
    for i, text in rows:
        words = WORD.findall((text or "").lower())
        grams = {tuple(words[k:k + n]) for k in range(len(words) - n + 1)}
        sets[i] = grams or ({tuple(words)} if words else set())
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {i: (len(s), find(i), find(i) == i) for i, s in sets.items()}


@pytest.mark.parametrize("block", [8_192, 3])
def test_near_duplicate_classes(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", block)
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block * 100)
    rows = made_up_texts()
    got = near_duplicate_classes(frame(spark, rows), shingle=4).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == near_classes(rows, 4, 80)


def test_no_pair_at_the_similarity_limit_is_lost(spark):
    """Pairs of texts that share 8 of 10 different words, which is a similarity of exactly 0.8."""
    shared = F.concat_ws(" ", *[F.concat((F.col("doc_id") / 2).cast("long").cast("string"), F.lit(f"x{k}")) for k in range(8)])
    pairs = spark.range(100_000).withColumnRenamed("id", "doc_id").withColumn("text", F.concat(shared, F.lit(" own"), "doc_id"))
    got = near_duplicate_classes(pairs, shingle=1)
    assert got.where("component_id = doc_id - doc_id % 2").count() == 100_000


def test_rows_without_an_id_are_kept(spark):
    got = near_duplicate_classes(frame(spark, [(None, "a b c"), (1, "a b c"), (2, "a b c")])).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in got) == [(0, None, True), (1, 1, True), (2, 1, False)]


@pytest.mark.parametrize("keep_first", [False, True])
def test_common_lines(spark, keep_first):
    rows = [(i, f"own {i}\n Shared Line \n\nlast {i % 2}") for i in range(6)]
    rows += [(6, None), (7, ""), (8, "shared line\nSHARED LINE"), (9, "\n"), (10, "é\r\nshared line\r")]
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").lower()
    documents = Counter(k for _, t in rows for k in {key(x) for x in (t or "").split("\n")})
    want, seen = {}, set()
    for i, text in rows:
        lines, kept = (text or "").split("\n"), []
        for x in lines:
            common = key(x) != "" and documents[key(x)] >= 4
            if not common or (keep_first and key(x) not in seen):
                kept.append(x)
            seen |= {key(x)} if common else set()
        want[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    got = drop_common_lines(frame(spark, rows), min_documents=4, keep_first=keep_first)
    assert got.columns == ["doc_id", "text", "row", "id", "size", "n_lines", "n_dropped"]
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.text or "") for r in got.collect()} == want


def test_repeated_passages(spark):
    rows, length = made_up_texts(2), 8
    words = [WORD.findall(t or "") for _, t in rows]
    starts = Counter(tuple(w[k:k + length]) for w in words for k in range(len(w) - length + 1))
    want = []
    for (i, _), w in zip(rows, words, strict=True):
        gone = set()
        for k in range(len(w) - length + 1):
            if starts[tuple(w[k:k + length])] > 1:
                gone.update(range(k, k + length))
        want.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    got = drop_repeated_passages(frame(spark, rows), length=length).collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_empty_tables(spark):
    none = frame(spark, [(1, "a")]).where("doc_id < 0")
    assert near_duplicate_classes(none).count() == 0
    assert drop_common_lines(none).count() == 0
    assert drop_repeated_passages(none).count() == 0
