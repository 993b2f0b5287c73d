"""Periodic runs against a search that compares every pair of words."""

import random

import numpy as np
import pytest

from flickfactor.llm.periodic_runs import periodic_runs, run_digests, word_runs

draw = random.Random(5)


def brute_force(words, least):
    """All runs as (start, stop, period), by start and then period."""
    periods = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            if stop - start >= period:
                periods.setdefault((start, stop + period), period)
            start = stop + 1
    return sorted(((a, b, p) for (a, b), p in periods.items() if b - a >= least), key=lambda r: (r[0], r[2]))


def fibonacci(n):
    a, b = [0], [0, 1]
    while len(b) < n:
        a, b = b, b + a
    return b[:n]


def looping(n, letters):
    words = []
    while len(words) < n:
        part = [draw.randrange(letters) for _ in range(draw.choice([1, 2, 3, 5, 9, 17]))]
        if words and draw.random() < 0.4:
            at = draw.randrange(len(words))
            part = words[at:at + draw.randint(1, 40)]
        words += (part * draw.randint(1, 9))[:draw.randint(1, 90)]
    return words


@pytest.mark.parametrize("words", [
    fibonacci(400),
    [bin(k).count("1") % 2 for k in range(512)],
    *[[0, 1] * m + [0] + [0, 1] * m for m in (6, 25, 70)],  # long periods made of a short one
    *[[0, 1, 1] * m + [0, 1] + [0, 1, 1] * (m + 4) for m in (9, 40)],
    *[looping(draw.randint(1, 250), letters) for letters in (2, 2, 3, 6) for _ in range(40)],
], ids=lambda words: f"{len(words)} words")
def test_all_runs_are_found(words):
    numbers = np.unique(np.array(words), return_inverse=True)[1]
    for least in (2, 12):
        assert [tuple(run) for run in word_runs(numbers, least).tolist()] == brute_force(words, least)


def test_texts(spark):
    loop = "a b c d " * 4
    texts = [None, "", " \n", "once", loop + "e", "x " + loop, "é ü " * 6, "same " * 30, "a b c d " * 2, loop + "e"]
    docs = spark.createDataFrame([(k, text, "kept") for k, text in enumerate(texts)], "doc_id int, text string, runs string")
    rows = {row["doc_id"]: row for row in periodic_runs(docs).collect()}
    assert [[tuple(run) for run in rows[k]["runs"]] for k in range(len(texts))] == [
        [], [], [], [], [(0, 16, 4)], [(1, 16, 4)], [(0, 12, 2)], [(0, 30, 1)], [], [(0, 16, 4)]]
    assert [rows[k]["collapsed"] for k in range(len(texts))] == [
        "", "", "", "once", "a b c d e", "x a b c d", "é ü", "same", "a b c d a b c d", "a b c d e"]
    digests = {row["doc_id"]: row for row in run_digests(periodic_runs(docs)).collect()}
    assert tuple(digests[5])[1:6] == (1, 1, 16, 4, 4000)
    assert tuple(digests[0])[1:6] == (0, None, None, None, None)
    assert periodic_runs(docs.limit(0)).count() == 0
