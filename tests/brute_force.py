"""Single-node reference implementations of computations that cannot be expressed in SQL."""

from collections import defaultdict

import numpy as np

from matinee.plans.page_features_sql import LABELED_POINTS
from tests.helpers import query_duckdb, read_rows


def valid_triples(data_dir):
    """Return a (user, movie, rating) tuple for each valid rating, ordered by line number."""
    rows = sorted(read_rows(data_dir, "ratings"), key=lambda row: row["line_no"])
    return [
        (row["user_id"], row["item_id"], row["rating"])
        for row in rows
        if row["rating"] in range(1, 6)
    ]


def movies_by_user(triples):
    rated_movies = defaultdict(set)
    for user, movie, _ in triples:
        rated_movies[user].add(movie)
    return rated_movies


def solve_users(triples, movie_factors, reg_param=0.01):
    """Solve for each user's factors by regularized least squares, with movie factors fixed."""
    by_user = defaultdict(list)
    for user, movie, rating in triples:
        by_user[user].append([*movie_factors[movie], rating])
    user_factors = {}
    for user, equations in by_user.items():
        rows = np.array(equations)[:, :-1]
        targets = np.array(equations)[:, -1]
        ridge = reg_param * len(rows) * np.eye(rows.shape[1])
        user_factors[user] = np.linalg.solve(rows.T @ rows + ridge, rows.T @ targets)
    return user_factors


def solve_movies(triples, user_factors, reg_param=0.01):
    return solve_users(
        [(movie, user, rating) for user, movie, rating in triples],
        user_factors,
        reg_param,
    )


def squared_error(triples, users, movies):
    return np.mean(
        [(rating - users[user] @ movies[movie]) ** 2 for user, movie, rating in triples]
    )


def movie_mean_baseline_mse(triples):
    by_movie = defaultdict(list)
    for _, movie, rating in triples:
        by_movie[movie].append(rating)
    return sum(np.var(ratings) * len(ratings) for ratings in by_movie.values()) / len(
        triples
    )


def rankings(queries, items, cosine=False):
    """Return the item ids and scores for each query, sorted by descending score."""
    ids = np.array(
        sorted(key for key, vector in items.items() if vector.any() or not cosine)
    )
    matrix = np.array([items[key] for key in ids])
    norms = np.linalg.norm(matrix, axis=1)
    ranked = {}
    for key, vector in queries.items():
        if vector.any() or not cosine:
            scores = (matrix * vector).sum(axis=1) / (
                norms * np.linalg.norm(vector) if cosine else 1
            )
            order = np.argsort(-(scores.round(9) if cosine else scores), kind="stable")
            ranked[key] = ids[order], scores[order]
    return ranked


def average_precision(ranking, relevant, k=None):
    positions = np.flatnonzero(np.isin(ranking[:k], list(relevant))) + 1
    return (np.arange(1, len(positions) + 1) / positions).sum() / min(
        len(relevant), k or len(relevant)
    )


def points(data_dir):
    """Return the feature matrix and label vector of the labeled pages."""
    table = query_duckdb(data_dir, LABELED_POINTS)
    return np.array(table["features"].to_pylist()), table["label"].to_numpy()


def entropy(labels):
    probabilities = np.bincount(labels) / max(len(labels), 1)
    return -sum(p * np.log2(p) for p in probabilities if p)


def information_gain(left_mask, labels):
    left = labels[left_mask]
    right = labels[~left_mask]
    return entropy(labels) - (
        len(left) * entropy(left) + len(right) * entropy(right)
    ) / len(labels)
