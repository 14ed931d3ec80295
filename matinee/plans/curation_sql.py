"""DuckDB reference queries for the curation jobs."""

from matinee.plans.inputs_sql import VALID_RATINGS
from matinee.plans.loading_sql import READ_MOVIES, READ_RATINGS

_ACTIVE_USERS = (
    "(SELECT user_id FROM valid GROUP BY user_id HAVING count(DISTINCT item_id) >= 20)"
)
_IS_PROFILE_COMPLETE = (
    "(age IS NOT NULL AND gender <> '' AND occupation <> '' AND zip_code <> '')"
)

VALIDATE_RATING_DATA = f"""
WITH {VALID_RATINGS},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY line_no) AS n FROM ratings)
SELECT 'rating_range' AS rule, count(*) AS n_checked,
       count(*) FILTER (rating IS NULL OR rating NOT BETWEEN 1 AND 5) AS n_failed
FROM ratings
UNION ALL
SELECT 'missing_time', count(*), count(*) FILTER (ts IS NULL) FROM ratings
UNION ALL
SELECT 'unknown_user', count(*),
       count(*) FILTER (user_id NOT IN (SELECT user_id FROM user_profiles))
FROM ratings
UNION ALL
SELECT 'unknown_movie', count(*), count(*) FILTER (item_id NOT IN (SELECT item_id FROM movies))
FROM ratings
UNION ALL
SELECT 'repeated_pair', count(*), count(*) FILTER (n > 1) FROM numbered
UNION ALL
SELECT 'incomplete_profile', count(*), count(*) FILTER ({_IS_PROFILE_COMPLETE} IS NOT TRUE) FROM user_profiles
UNION ALL
SELECT 'few_ratings', count(*), count(*) FILTER (user_id NOT IN {_ACTIVE_USERS}) FROM user_profiles
"""

RATING_TRIPLES = f"""
WITH {VALID_RATINGS}
SELECT line_no, user_id, item_id, rating::DOUBLE AS rating FROM valid
"""

ELIGIBLE_RATING_TRIPLES = f"""{RATING_TRIPLES}
WHERE user_id IN {_ACTIVE_USERS} AND user_id IN (SELECT user_id FROM user_profiles WHERE {_IS_PROFILE_COMPLETE})
"""

UPSERT_RATINGS = f"""
WITH {VALID_RATINGS},
candidates AS (
    SELECT *, 'stored' AS source FROM valid
    UNION ALL BY NAME
    SELECT *, 'delivered' AS source FROM ({READ_RATINGS}) WHERE status = 'ok')
SELECT user_id, item_id, rating, ts, source
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY user_id, item_id ORDER BY ts DESC NULLS LAST, source, line_no DESC) = 1
"""

UPSERT_MOVIES = f"""
WITH delivered AS (
    SELECT * FROM ({READ_MOVIES}) WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY line_no DESC) = 1)
SELECT item_id, title, release_date,
       if(item_id IN (SELECT item_id FROM movies), 'updated', 'inserted') AS outcome
FROM delivered
UNION ALL
SELECT item_id, title, release_date, 'kept' FROM movies ANTI JOIN delivered USING (item_id)
"""
