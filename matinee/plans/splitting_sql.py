"""DuckDB reference queries for the train/test split jobs."""

_SPLITS = "['u1', 'u2', 'u3', 'u4', 'u5', 'ua', 'ub']"

KFOLD_SPLIT = """
SELECT line_no, user_id, item_id, ntile(5) OVER (ORDER BY line_no)::INT AS fold FROM ratings
"""

PER_USER_HOLDOUT = """
SELECT line_no, user_id, item_id,
       row_number() OVER (PARTITION BY user_id ORDER BY line_no) AS user_position,
       if(user_position <= 10, 'test', 'base') AS side_a,
       if(user_position BETWEEN 11 AND 20, 'test', 'base') AS side_b
FROM ratings
"""

CAPPED_HOLDOUT = f"""
WITH taken AS (
    SELECT line_no, row_number() OVER (ORDER BY line_no) AS test_no
    FROM ({PER_USER_HOLDOUT}) WHERE side_a = 'test' QUALIFY test_no <= 100000)
SELECT line_no, user_id, item_id, if(test_no IS NULL, 'base', 'test') AS side, test_no
FROM ratings LEFT JOIN taken USING (line_no)
"""

WRITE_RATING_SPLITS = f"""
WITH sides AS (SELECT * FROM unnest({_SPLITS}) splits(split), unnest(['base', 'test']) names(side)),
placed AS (
    SELECT ratings.*, unnest({_SPLITS}) AS split,
           unnest([if(fold = n, 'test', 'base') FOR n IN range(1, 6)] || [side_a, side_b]) AS side
    FROM ratings JOIN ({KFOLD_SPLIT}) USING (line_no) JOIN ({PER_USER_HOLDOUT}) USING (line_no))
SELECT split, side, count(line_no) AS n_rows, count(DISTINCT user_id) AS n_users,
       count(DISTINCT item_id) AS n_items, coalesce(sum(rating), 0)::BIGINT AS rating_sum
FROM sides LEFT JOIN placed USING (split, side) GROUP BY split, side
"""
