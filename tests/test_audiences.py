"""Related videos and the engaged core against plain Python on made-up comment graphs."""

import random
from collections import defaultdict
from fractions import Fraction
from itertools import permutations
from math import sqrt

import pytest

from flickfactor.operators import related
from flickfactor.operators.comments import mutual_core
from flickfactor.operators.related import related_videos
from flickfactor.plans import implicit
from tests.oracle import assert_matches

draw = random.Random(12)
PAIRS = "user_id long, video_id long"


def most_similar(pairs, n):
    users = defaultdict(set)
    for user, video in pairs:
        users[video].add(user)
    rows, found = defaultdict(list), set()
    for a, b in permutations(users, 2):
        shared = len(users[a] & users[b])
        if shared:
            rows[a].append((-Fraction(shared**2, len(users[b])), -shared, b))
    for a, others in rows.items():
        for rank, (_, shared, b) in enumerate(sorted(others)[:n], 1):
            found.add((a, rank, b, -shared, round(-shared / sqrt(len(users[a]) * len(users[b])), 12)))
    return found


@pytest.mark.parametrize("active_users, per_part", [(10, 1000), (3, 4), (1, 1000)])
def test_related_videos_equal_all_pairs(spark, monkeypatch, active_users, per_part):
    monkeypatch.setattr(related, "ACTIVE_USERS", active_users)
    monkeypatch.setattr(related, "VIDEOS_PER_PART", per_part)
    pairs = {(draw.randint(20, 60), draw.randint(0, 90)) for _ in range(350)}
    pairs |= {(1, video) for video in range(0, 160)} | {(2, video) for video in range(60, 140)}  # most pairs of videos share only these
    pairs |= {(3, video) for video in range(0, 160, 3)} | {(100, 500), (101, 501)}
    got = {(*tuple(r)[:4], round(r.similarity, 12)) for r in related_videos(spark.createDataFrame(sorted(pairs), PAIRS), 5).collect()}
    assert got == most_similar(pairs, 5)


def test_an_active_user_is_dealt_out(spark, monkeypatch):
    monkeypatch.setattr(related, "VIDEOS_PER_PART", 10)
    pairs = spark.createDataFrame([(1, video) for video in range(200)] + [(2, 1), (2, 2)], PAIRS)
    plan_rows = related.dealt_pairs(pairs)[0].groupBy("user_id", "part").count().collect()
    assert len(plan_rows) > 15 and max(r["count"] for r in plan_rows) < 40


def test_no_comments(spark):
    empty = spark.createDataFrame([], PAIRS)
    assert related_videos(empty).count() == 0 and mutual_core(empty).count() == 0


def test_core_equals_peeling(spark):
    pairs = {(draw.randint(0, 60), draw.randint(0, 60)) for _ in range(330)}
    pairs |= {(1000 + k, 2000 + k + j) for k in range(12) for j in range(4)}  # a chain that falls apart from its end
    core = set(pairs)
    while True:
        users, videos = defaultdict(int), defaultdict(int)
        for user, video in core:
            users[user] += 1
            videos[video] += 1
        kept = {(u, v) for u, v in core if users[u] >= 4 and videos[v] >= 4}
        if kept == core:
            break
        core = kept
    got = {tuple(r) for r in mutual_core(spark.createDataFrame(sorted(pairs), PAIRS), 4).collect()}
    assert core and got == {(u, v, users[u], videos[v]) for u, v in core}


def test_related_videos_of_the_comment_log(spark, sf0001, odd_dir):
    for folder in (sf0001, odd_dir):
        assert_matches(implicit.related_videos(spark, folder), implicit.RELATED_VIDEOS_SQL, folder)
