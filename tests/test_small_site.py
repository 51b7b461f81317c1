"""End-to-end query tests on a synthetic four-movie dataset, with hand-computed expected results."""

import math

import pytest

from reelrank.queries import all_queries
from tests import odd_site
from tests.support import assert_same_rows

JANUARY, FEBRUARY = 100, 40 * 86_400


def make_movie(mid: int, name: str, release_date: str) -> tuple:
    return mid, name, None, None, release_date, None, None, "War", None, None


def make_request(
    seq: int,
    kind: str,
    username: str | None = None,
    uid: int | None = None,
    mid: int | None = None,
) -> tuple:
    return seq, kind, username, uid, mid, None, None, 0


SITE_TABLES = {
    "movies": [
        make_movie(1, "One", "May"),
        make_movie(2, "Two", "June"),
        make_movie(3, "Three", "April"),
        make_movie(4, "Four", "July"),
    ],
    "genre_labels": [("War",)],
    "ratings": [
        (10, 1, 4.0, JANUARY),
        (10, 1, 2.0, JANUARY + 1),
        (20, 1, 3.0, JANUARY),
        (20, 2, 5.0, FEBRUARY),
        (99, 0, 3.25, FEBRUARY),
    ],
    "movie_tags": [(10, 1, "grim", 0), (20, 1, " ", 0), (98, 8, "lost", 0)],
    "app_users": [
        ("ana", 10, False, 5, ["War"]),
        ("bo", 20, True, 7, []),
        ("twin", 20, True, 6, []),
    ],
    "movie_neighbours": [(1, [(2, 0.7), (9, 0.95), (3, 0.9)])],
    "movie_factors": [
        (1, [1.0, 0.0]),
        (2, [0.0, 2.0]),
        (3, [4.0, 3.0]),
        (4, [-1.0, 0.0]),
    ],
    "user_factors": [(10, [1.0, 1.0])],
    "rating_events": [(1, 10, 2, 5.0, 0), (2, 10, 1, 2.0, 0)],
    "requests": [
        make_request(1, "info", "ana", mid=1),
        make_request(2, "info", "nobody", mid=3),
        make_request(3, "user", "Ana"),
        make_request(4, "user", uid=20),
        make_request(5, "home", "ana"),
    ],
}


def test_realtime_hit_rate_with_one_hit_at_rank_two_and_one_miss(spark, tmp_path):
    neighbours = [(1, [(2, 0.8), (3, 0.9)]), (2, [(1, 0.8)]), (3, [(1, 0.9)])]
    events = [(seq, 30, mid, 4.0, 0) for seq, mid in enumerate([1, 2, 4])]
    data_dir = odd_site.write(
        tmp_path,
        SITE_TABLES | {"movie_neighbours": neighbours, "rating_events": events},
    )
    assert_same_rows(
        all_queries()["realtime_hit_rate"](spark, data_dir).drop("event_day"),
        [(2, 1, 1, 0.25)],
    )
