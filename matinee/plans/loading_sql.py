"""DuckDB reference queries for the loading jobs."""

from matinee.plans.inputs_sql import parse_finite_number

READ_USERS = """
WITH split AS (SELECT DISTINCT line_no, string_split(line, '|') AS f FROM user_lines),
checked AS (
    SELECT line_no,
           CASE WHEN len(f) <> 5 THEN 'bad_field_count'
                WHEN NOT regexp_full_match(f[1], '[0-9]{1,18}') THEN 'bad_id'
                WHEN NOT regexp_full_match(f[2], '[0-9]{0,9}') THEN 'bad_age'
                ELSE 'ok' END AS status,
           CASE WHEN status = 'ok' THEN [nullif(text, '') FOR text IN f] END AS ok
    FROM split)
SELECT line_no, status, ok[1]::BIGINT AS user_id, ok[2]::INT AS age, ok[3] AS gender,
       ok[4] AS occupation, ok[5] AS zip_code
FROM checked
"""

READ_MOVIES = """
WITH split AS (SELECT DISTINCT line_no, string_split(line, '|') AS f FROM movie_lines),
checked AS (
    SELECT line_no,
           CASE WHEN len(f) <> 24 THEN 'bad_field_count'
                WHEN NOT regexp_full_match(f[1], '[0-9]{1,18}') THEN 'bad_id'
                WHEN NOT list_has_all(['0', '1'], f[6:]) THEN 'bad_flag'
                ELSE 'ok' END AS status,
           CASE WHEN status = 'ok' THEN [nullif(text, '') FOR text IN f] END AS ok
    FROM split)
SELECT line_no, status, ok[1]::BIGINT AS item_id, ok[2] AS title, ok[3] AS release_date,
       ok[4] AS video_release_date, ok[5] AS url, ok[6:]::INT[] AS genre_flags
FROM checked
"""

READ_RATINGS = """
WITH split AS (SELECT DISTINCT line_no, string_split(line, chr(9)) AS f FROM rating_lines),
checked AS (
    SELECT line_no,
           CASE WHEN len(f) <> 4 THEN 'bad_field_count'
                WHEN NOT regexp_full_match(f[1], '[0-9]{1,18}') THEN 'bad_id'
                WHEN NOT regexp_full_match(f[2], '[0-9]{1,18}') THEN 'bad_id'
                WHEN NOT regexp_full_match(f[3], '[1-5]') THEN 'bad_rating'
                WHEN NOT regexp_full_match(f[4], '[0-9]{1,18}') THEN 'bad_time'
                ELSE 'ok' END AS status,
           CASE WHEN status = 'ok' THEN f END AS ok
    FROM split)
SELECT line_no, status, ok[1]::BIGINT AS user_id, ok[2]::BIGINT AS item_id, ok[3]::INT AS rating,
       ok[4]::BIGINT AS ts
FROM checked
"""

READ_LABELED_PAGES = f"""
WITH split AS (
    SELECT DISTINCT line_no, [replace(text, '"', '') FOR text IN string_split(line, chr(9))] AS f
    FROM page_lines),
parsed AS (
    SELECT *, [if(text = '?', 0, {parse_finite_number("text")}) FOR text IN f[5:26]] AS numbers
    FROM split),
checked AS (
    SELECT *, CASE WHEN len(f) <> 27 THEN 'bad_field_count'
                   WHEN f[27] NOT IN ('0', '1') THEN 'bad_label'
                   WHEN list_count(numbers) < 22 THEN 'bad_number'
                   ELSE 'ok' END AS status
    FROM parsed)
SELECT line_no, status, if(status = 'ok', f[4], NULL) AS category,
       if(status = 'ok', numbers, NULL) AS features, if(status = 'ok', f[27], NULL)::INT AS label
FROM checked
"""

IMPORT_DATA_SET = f"""
WITH split AS (
    SELECT DISTINCT line_no, string_split(replace(line, '"', ''), chr(9)) AS f FROM page_lines),
width AS (SELECT len(f) AS n FROM split WHERE n > 5 GROUP BY n ORDER BY count(*) DESC, n LIMIT 1),
parsed AS (
    SELECT f, [if(text = '?', 0, {parse_finite_number("text")}) FOR text IN f[5:-2]] AS numbers
    FROM split),
statuses AS (
    SELECT 'users' AS source, status FROM ({READ_USERS})
    UNION ALL SELECT 'movies', status FROM ({READ_MOVIES})
    UNION ALL SELECT 'ratings', status FROM ({READ_RATINGS})
    UNION ALL
    SELECT 'pages', CASE WHEN len(f) IS DISTINCT FROM (SELECT n FROM width) THEN 'bad_field_count'
                         WHEN f[-1] NOT IN ('0', '1') THEN 'bad_label'
                         WHEN list_count(numbers) < len(numbers) THEN 'bad_number'
                         ELSE 'ok' END
    FROM parsed),
sources(source, n_fields) AS (
    VALUES ('users', 5), ('movies', 24), ('ratings', 4), ('pages', (SELECT n::INT FROM width)))
SELECT source, n_fields, count(*) FILTER (status = 'ok') AS n_accepted,
       count(*) FILTER (status = 'bad_field_count') AS n_bad_width,
       count(*) FILTER (status NOT IN ('ok', 'bad_field_count')) AS n_bad_value
FROM sources LEFT JOIN statuses USING (source) GROUP BY source, n_fields
"""
