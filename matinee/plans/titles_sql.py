"""DuckDB reference queries for the title jobs."""

from matinee.plans.inputs_sql import CLEAN_TITLE, MOVIE_TERMS, TERM_LIST

TITLE_TOKENS = (
    f"SELECT item_id, {CLEAN_TITLE} AS clean_title, {TERM_LIST} AS terms FROM movies"
)

TITLE_VOCABULARY = f"""
WITH {MOVIE_TERMS}
SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_index, count(*) AS n_movies
FROM terms GROUP BY term
"""

TITLE_TERM_VECTORS = f"""
WITH {MOVIE_TERMS}
SELECT item_id, term, dense_rank() OVER (ORDER BY term) - 1 AS term_index,
       1 / sqrt(count(*) OVER (PARTITION BY item_id)) AS weight
FROM terms
"""

TITLE_SPARSE_VECTORS = f"""
WITH entries AS ({TITLE_TERM_VECTORS})
SELECT item_id, (SELECT count(DISTINCT term) FROM entries) AS size,
       coalesce(list(term_index ORDER BY term_index) FILTER (term IS NOT NULL), []) AS indices,
       coalesce(list(weight) FILTER (term IS NOT NULL), []) AS "values"
FROM movies LEFT JOIN entries USING (item_id) GROUP BY item_id
"""

NEW_TITLE_VECTORS = f"""
WITH {MOVIE_TERMS},
delivered AS (
    SELECT DISTINCT line_no, string_split(line, '|')[2] AS title
    FROM movie_lines WHERE len(string_split(line, '|')) = 24),
words AS (SELECT DISTINCT line_no, unnest({TERM_LIST}) AS word FROM delivered),
looked_up AS (SELECT *, word IN (SELECT term FROM terms) AS known FROM words)
SELECT line_no, coalesce(list(word ORDER BY word) FILTER (known), []) AS terms,
       1 / sqrt(nullif(count(*) FILTER (known), 0)) AS weight,
       (count(*) FILTER (NOT known))::INT AS n_unknown
FROM delivered LEFT JOIN looked_up USING (line_no) GROUP BY line_no
"""

SIMILAR_TITLES = f"""
WITH {MOVIE_TERMS},
sized AS (SELECT *, count(*) OVER (PARTITION BY item_id) AS size FROM terms),
pairs AS (
    SELECT a.item_id, b.item_id AS similar_id, count(*) / sqrt(a.size * b.size) AS cosine
    FROM sized a JOIN sized b ON a.term = b.term AND a.item_id <> b.item_id
    GROUP BY a.item_id, b.item_id, a.size, b.size)
SELECT item_id,
       row_number() OVER (PARTITION BY item_id ORDER BY round(cosine, 9) DESC, similar_id)::INT
           AS position,
       similar_id, cosine
FROM pairs QUALIFY position <= 10
"""
