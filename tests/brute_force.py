"""Brute-force reference implementations of logic that is hard to express in SQL, independent of the library."""

import re
from collections import defaultdict

import numpy as np
from numpy.linalg import norm, solve


def rank_scores(
    scores: dict[int, float], threshold: float, limit: int | None = None
) -> list[tuple[int, float]]:
    """Return the top ``(mid, score)`` pairs above the threshold, ordered by score (six decimals), then by id."""
    candidates = [
        (mid, float(score))
        for mid, score in scores.items()
        if round(score, 6) > threshold
    ]
    return sorted(candidates, key=lambda entry: (-round(entry[1], 6), entry[0]))[:limit]


def cosine_similarities(vector, others: dict) -> dict[int, float]:
    """Return the cosine similarity of ``vector`` to each of the other vectors, skipping zero vectors."""
    nonzero = {
        mid: other for mid, other in others.items() if np.any(other) and np.any(vector)
    }
    return {
        mid: np.dot(vector, other) / norm(vector) / norm(other)
        for mid, other in nonzero.items()
    }


def neighbours(vectors: dict, limit: int | None = None) -> dict[int, list]:
    """Return each movie's nearest neighbours with a cosine similarity above 0.6."""
    return {
        mid: rank_scores(
            cosine_similarities(
                vector, {other: vectors[other] for other in vectors if other != mid}
            ),
            0.6,
            limit,
        )
        for mid, vector in vectors.items()
    }


def top_movies(
    user_vector, movie_vectors: dict, limit: int = 20
) -> list[tuple[int, float]]:
    """Return the movies with the highest positive dot product with the user vector."""
    return rank_scores(
        {mid: np.dot(user_vector, vector) for mid, vector in movie_vectors.items()},
        0.0,
        limit,
    )


def compute_realtime_recommendations(
    events: list[tuple], ratings: list[tuple], similarity_lists: dict
) -> dict[int, list]:
    """Return each user's recommendations after their last event. Similarity lists must be sorted descending."""
    recommendations = {}
    for uid in {event[1] for event in events}:
        user_events = [event[2:4] for event in sorted(events) if event[1] == uid]
        seen, scores = {row[1] for row in ratings if row[0] == uid} | dict(
            user_events
        ).keys(), {}
        for candidate in [
            mid
            for mid, _ in similarity_lists.get(user_events[-1][0], [])
            if mid not in seen
        ][:20]:
            similarities = dict(similarity_lists.get(candidate, []))
            if matches := [
                (similarities[mid], score)
                for mid, score in user_events[-20:]
                if round(similarities.get(mid, 0), 6) > 0.7
            ]:
                n_liked = sum(score > 3 for _, score in matches)
                log_like_ratio = np.log10(
                    max(n_liked, 1) / max(len(matches) - n_liked, 1)
                )
                scores[candidate] = (
                    np.mean([sim * score for sim, score in matches]) + log_like_ratio
                )
        recommendations[uid] = rank_scores(scores, -np.inf)
    return recommendations


def solve_ridge(rows: list[tuple], fixed_factors: dict, reg: float) -> dict:
    """Solve a ridge regression per key over ``key, other_id, score`` rows, with the other side's factors fixed."""
    by_key = defaultdict(list)
    for key, other_id, score in rows:
        by_key[key].append((fixed_factors[other_id], score))
    factors = {}
    for key, entries in by_key.items():
        design, scores = map(np.array, zip(*entries))
        factors[key] = solve(
            design.T @ design + reg * len(scores) * np.eye(design.shape[1]),
            design.T @ scores,
        )
    return factors


def fit_als(
    ratings: list[tuple], movie_factors: dict, reg: float, iterations: int
) -> tuple[dict, dict, list[tuple]]:
    """Fit ALS from initial movie factors. Return user factors, movie factors and ``iteration, rmse, objective`` rows."""
    history, user_factors = [], {}
    for iteration in range(1, iterations + 1):
        user_factors = solve_ridge(
            [(uid, mid, score) for uid, mid, score, _ in ratings], movie_factors, reg
        )
        movie_factors = solve_ridge(
            [(mid, uid, score) for uid, mid, score, _ in ratings], user_factors, reg
        )
        squared_error = sum(
            (score - user_factors[uid] @ movie_factors[mid]) ** 2
            for uid, mid, score, _ in ratings
        )
        l2_penalty = sum(
            reg
            * (
                user_factors[uid] @ user_factors[uid]
                + movie_factors[mid] @ movie_factors[mid]
            )
            for uid, mid, *_ in ratings
        )
        history.append(
            (
                iteration,
                float(np.sqrt(squared_error / len(ratings))),
                float(squared_error + l2_penalty),
            )
        )
    return user_factors, movie_factors, history


def murmur3(data: bytes, seed: int = 42) -> int:
    """Return the 32-bit x86 MurmurHash3 of the data as a signed integer."""
    mask = 2**32 - 1

    def rotate_left(value: int, bits: int) -> int:
        return (value << bits | value >> (32 - bits)) & mask

    state = seed
    for start in range(0, len(data), 4):
        block = data[start : start + 4]
        state ^= (
            rotate_left(int.from_bytes(block, "little") * 0xCC9E2D51 & mask, 15)
            * 0x1B873593
            & mask
        )
        if len(block) == 4:
            state = rotate_left(state, 13) * 5 + 0xE6546B64 & mask
    state ^= len(data)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor & mask
    return state - 2**32 * (state >= 2**31)


def genre_term_frequencies(genres: str | None) -> np.ndarray:
    """Return the term frequencies of a genre string, hashed into 50 buckets."""
    tokens = re.split(r"[| \t\n\v\f\r]", (genres or "").lower())
    while genres and tokens and not tokens[-1]:
        tokens.pop()
    return np.bincount([murmur3(token.encode()) % 50 for token in tokens], minlength=50)


def genre_idf_weights(term_freqs: dict) -> tuple[np.ndarray, np.ndarray]:
    """Return the document frequency and IDF weight of each bucket."""
    doc_freq = sum(tf > 0 for tf in term_freqs.values())
    return doc_freq, np.log((len(term_freqs) + 1) / (doc_freq + 1))


def username_to_id(name: str) -> int:
    """Hash a username to its user id, as Java's ``String.hashCode`` does."""
    value = 0
    for code_unit in np.frombuffer(name.encode("utf-16-le"), "<u2").tolist():
        value = (31 * value + code_unit) % 2**32
    return value - 2**32 * (value >= 2**31)


def apply_account_requests(
    users: list[tuple], requests: list[tuple]
) -> tuple[list[tuple], list[int]]:
    """Apply the requests in order. Return the resulting accounts and the ``seq`` of each rejected request."""
    accounts = {row[0]: row for row in users}
    rejected = []
    for seq, kind, name, _, _, arg, _, ts in sorted(requests):
        if kind == "register" and name is not None and name not in accounts:
            accounts[name] = name, username_to_id(name), True, ts, []
        elif kind == "remove_user" and name in accounts:
            del accounts[name]
        elif kind == "pref" and name in accounts and arg is not None:
            _, uid, _, signup_ts, genres = accounts[name]
            new_genres = arg.rstrip(",").split(",") if arg.rstrip(",") else []
            accounts[name] = name, uid, False, signup_ts, (genres or []) + new_genres
        elif kind in ("register", "remove_user", "pref"):
            rejected.append(seq)
    return list(accounts.values()), rejected


def edit_distance(left: str, right: str) -> int:
    """Return the Levenshtein distance between two strings."""
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]
