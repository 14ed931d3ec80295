"""DuckDB reference queries for the evaluation jobs."""

from matinee.plans.inputs_sql import ERROR_COLUMNS, FULL_RANKINGS, PREDICTIONS

_PER_USER_METRICS = f"""{FULL_RANKINGS},
hits AS (
    SELECT user_id, position,
           row_number() OVER (PARTITION BY user_id ORDER BY position) / position AS prec
    FROM ranked WHERE is_rated),
sizes AS (
    SELECT user_id, count(item_id) AS n_relevant
    FROM user_factors LEFT JOIN relevant USING (user_id) GROUP BY user_id),
per_user AS (
    SELECT user_id, n_relevant, (count(*) FILTER (position <= 10))::INT AS n_hits,
           coalesce(sum(prec) FILTER (position <= 10), 0)
               / nullif(least(n_relevant, 10), 0) AS at_10,
           coalesce(sum(prec), 0) / nullif(n_relevant, 0) AS uncut
    FROM sizes LEFT JOIN hits USING (user_id) GROUP BY user_id, n_relevant)"""

RATING_ERROR = f"WITH {PREDICTIONS} SELECT {ERROR_COLUMNS} FROM predicted"

RATING_ERROR_BY_OCCUPATION = f"""
WITH {PREDICTIONS}
SELECT occupation, {ERROR_COLUMNS}
FROM predicted LEFT JOIN user_profiles USING (user_id) GROUP BY occupation
"""

AVERAGE_PRECISION_AT_10 = f"""
WITH {_PER_USER_METRICS}
SELECT user_id, n_relevant, n_hits, coalesce(at_10, 1) AS average_precision FROM per_user
"""

MAP_AT_10 = f"""
WITH {_PER_USER_METRICS}
SELECT count(*) AS n_ranked, count(at_10) AS n_judged, avg(coalesce(at_10, 0)) AS map_at_10
FROM per_user
"""

MEAN_AVERAGE_PRECISION = f"""
WITH {_PER_USER_METRICS}
SELECT count(uncut) AS n_judged, avg(uncut) AS mean_average_precision FROM per_user
"""

RECOMMENDATION_COVERAGE = f"""
WITH {FULL_RANKINGS},
slots AS (SELECT item_id, count(*) AS slots FROM ranked WHERE position <= 10 GROUP BY item_id),
rated AS (SELECT item_id, count(*) AS rated FROM valid GROUP BY item_id),
genres AS (SELECT genre::INT AS genre FROM range(-1, 19) numbers(genre)),
members AS (SELECT genre, item_id FROM genres, movies WHERE genre < 0 OR genre_flags[genre + 1] = 1)
SELECT genre, count(item_id) AS n_movies, count(features) AS n_modelled,
       count(slots) AS n_recommended, coalesce(sum(slots), 0)::BIGINT AS n_slots,
       coalesce(sum(rated), 0)::BIGINT AS n_ratings,
       n_recommended / nullif(n_movies, 0) AS coverage,
       n_slots / any_value(all_slots) AS slot_share,
       n_ratings / any_value(all_ratings) AS rating_share
FROM genres LEFT JOIN members USING (genre) LEFT JOIN movie_factors USING (item_id)
            LEFT JOIN slots USING (item_id) LEFT JOIN rated USING (item_id),
     (SELECT sum(slots) AS all_slots FROM slots), (SELECT sum(rated) AS all_ratings FROM rated)
GROUP BY genre
"""
