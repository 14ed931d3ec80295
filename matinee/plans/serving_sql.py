"""DuckDB reference queries for the serving jobs, using brute-force scoring of all pairs."""

from matinee.plans.inputs_sql import FULL_RANKINGS, PREDICTIONS, SCORE

_COSINES = f"""
vectors AS (
    SELECT *, nullif(sqrt(list_dot_product(features::DOUBLE[], features::DOUBLE[])), 0) AS length
    FROM movie_factors),
cosines AS (
    SELECT u.item_id, m.item_id AS similar_id, {SCORE} / (u.length * m.length) AS cosine
    FROM vectors u, vectors m),
nearest AS (
    SELECT *, row_number() OVER (
        PARTITION BY item_id ORDER BY round(cosine, 9) DESC NULLS LAST, similar_id)::INT AS position
    FROM cosines)"""

PREDICT_RATING = f"""
SELECT user_id, item_id, {SCORE} AS prediction
FROM user_factors u, movie_factors m WHERE user_id = 789 AND item_id = 567
"""

PREDICT_RATINGS = f"""
WITH {PREDICTIONS}
SELECT line_no, user_id, item_id, rating, prediction FROM predicted WHERE prediction IS NOT NULL
"""

RECOMMEND_FOR_USER = f"""
WITH {FULL_RANKINGS}
SELECT position, item_id, title, score
FROM ranked LEFT JOIN movies USING (item_id) WHERE user_id = 789 AND position <= 10
"""

RECOMMEND_ALL_USERS = f"""
WITH {FULL_RANKINGS}
SELECT user_id, position, item_id, score, is_rated FROM ranked WHERE position <= 10
"""

RECOMMEND_UNSEEN = f"""
WITH {FULL_RANKINGS},
unseen AS (
    SELECT user_id, item_id, score,
           row_number() OVER (PARTITION BY user_id ORDER BY ranked.position)::INT AS position
    FROM ranked WHERE NOT is_rated)
SELECT user_id, position, item_id, title, score
FROM unseen LEFT JOIN movies USING (item_id) WHERE position <= 10
"""

WATCHED_VS_RECOMMENDED = f"""
WITH {FULL_RANKINGS},
listed AS (
    SELECT user_id, 'watched' AS kind,
           row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, item_id)::INT AS position,
           item_id, rating::DOUBLE AS value
    FROM valid
    UNION ALL
    SELECT user_id, 'recommended', position, item_id, score FROM ranked)
SELECT user_id, kind, position, item_id, title, value
FROM listed LEFT JOIN movies USING (item_id) WHERE position <= 10
"""

MOVIE_COSINE = f"""
WITH {_COSINES}
SELECT similar_id AS item_id, title, cosine,
       if(position <= 10 AND cosine IS NOT NULL, position, NULL) AS position
FROM nearest LEFT JOIN movies ON movies.item_id = similar_id WHERE nearest.item_id = 567
"""

SIMILAR_MOVIES = f"""
WITH {_COSINES}
SELECT nearest.item_id, position, similar_id, title AS similar_title, cosine
FROM nearest LEFT JOIN movies ON movies.item_id = similar_id
WHERE position <= 10 AND cosine IS NOT NULL
"""
