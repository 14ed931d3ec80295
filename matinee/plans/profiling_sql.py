"""DuckDB reference queries for the profiling jobs."""

from matinee.plans.inputs_sql import MOVIE_TERMS, MOVIE_YEARS, VALID_RATINGS

USER_SUMMARY = """
SELECT count(*) AS n_users,
       coalesce(list_sort(list_distinct(list(gender))), []) AS genders,
       count(DISTINCT occupation) AS n_occupations, count(DISTINCT zip_code) AS n_zip_codes
FROM user_profiles
"""

AGE_DISTRIBUTION = """
SELECT age, count(*) AS n_users FROM user_profiles GROUP BY age ORDER BY age NULLS FIRST
"""

OCCUPATION_DISTRIBUTION = """
SELECT occupation, count(*) AS n_users,
       row_number() OVER (ORDER BY count(*), occupation NULLS FIRST) AS position
FROM user_profiles GROUP BY occupation
"""

OCCUPATION_INDEX = """
SELECT occupation, row_number() OVER (ORDER BY occupation) - 1 AS occupation_index,
       count(*) AS n_users
FROM user_profiles WHERE occupation IS NOT NULL GROUP BY occupation
"""

MOVIE_SUMMARY = f"""
WITH {MOVIE_YEARS}, {MOVIE_TERMS}
SELECT count(*) AS n_movies, count(release_year) AS n_dated, avg(release_year) AS mean_year,
       (SELECT count(DISTINCT term) FROM terms) AS n_terms
FROM years
"""

RELEASE_YEARS = f"""
WITH {MOVIE_YEARS}
SELECT *, coalesce(release_year, avg(release_year) OVER ()) AS filled_year FROM years
"""

MOVIE_AGE_DISTRIBUTION = f"""
SELECT round(1998 - filled_year, 6) AS movie_age, count(*) AS n_movies
FROM ({RELEASE_YEARS}) GROUP BY movie_age ORDER BY movie_age
"""

RATING_SUMMARY = f"""
WITH {VALID_RATINGS}
SELECT count(*) AS n_ratings, (SELECT count(*) FROM ratings) - count(*) AS n_skipped,
       min(rating) AS min_rating, max(rating) AS max_rating, avg(rating) AS mean_rating,
       count(*) / (SELECT nullif(count(*), 0) FROM user_profiles) AS ratings_per_user,
       count(*) / (SELECT nullif(count(*), 0) FROM movies) AS ratings_per_movie
FROM valid
"""

USER_RATING_VALUES = f"""
WITH {VALID_RATINGS}
SELECT user_id, rating, count(*) AS times FROM valid GROUP BY user_id, rating
"""

USER_RATING_COUNTS = f"""
WITH {VALID_RATINGS}
SELECT user_id, count(*) AS n_ratings FROM valid GROUP BY user_id ORDER BY user_id
"""

USER_ITEM_SETS = f"""
WITH {VALID_RATINGS}
SELECT user_id, count(DISTINCT item_id) AS n_items, list_sort(list(DISTINCT item_id)) AS item_ids
FROM valid GROUP BY user_id
"""

USER_HISTORY = f"""
WITH {VALID_RATINGS}
SELECT line_no, user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, item_id, line_no) AS position,
       item_id, title, rating
FROM valid LEFT JOIN movies USING (item_id)
"""

MOVIE_RATING_STATS = f"""
WITH {VALID_RATINGS}
SELECT item_id, title, count(rating) AS n_ratings, count(DISTINCT user_id) AS n_users,
       min(rating) AS min_rating, max(rating) AS max_rating, avg(rating) AS mean_rating
FROM valid FULL JOIN movies USING (item_id) GROUP BY item_id, title
"""

RATINGS_BY_OCCUPATION_AND_MOVIE_AGE = f"""
WITH {VALID_RATINGS}, {MOVIE_YEARS}
SELECT occupation, 1998 - release_year AS movie_age, count(*) AS n_ratings,
       count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating
FROM valid JOIN user_profiles USING (user_id) JOIN years USING (item_id)
GROUP BY occupation, movie_age
"""
