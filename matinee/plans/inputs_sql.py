"""Common table expressions shared by the DuckDB reference queries."""

from __future__ import annotations

from matinee.sources.tables import feature_names

VALID_RATINGS = "valid AS (SELECT * FROM ratings WHERE rating BETWEEN 1 AND 5)"

MOVIE_YEARS = """
years AS (
    SELECT item_id,
           CASE WHEN regexp_full_match(right(release_date, 4), '[0-9]{4}')
                THEN nullif(right(release_date, 4)::INT, 1900) END AS release_year
    FROM movies)"""

CLEAN_TITLE = r"regexp_replace(title, '\([A-Za-z0-9_]+\)', '', 'g')"
TERM_LIST = (
    f"coalesce([term FOR term IN string_split({CLEAN_TITLE}, ' ') IF term <> ''], [])"
)
MOVIE_TERMS = (
    f"terms AS (SELECT DISTINCT item_id, unnest({TERM_LIST}) AS term FROM movies)"
)

SCORE = "list_dot_product(u.features::DOUBLE[], m.features::DOUBLE[])"

PREDICTIONS = f"""{VALID_RATINGS},
predicted AS (
    SELECT valid.*, {SCORE} AS prediction
    FROM valid LEFT JOIN user_factors u USING (user_id)
               LEFT JOIN movie_factors m USING (item_id))"""

ERROR_COLUMNS = """count(*) AS n_ratings, count(prediction) AS n_scored,
       avg((rating - prediction) ** 2) AS mse, sqrt(avg((rating - prediction) ** 2)) AS rmse"""

FULL_RANKINGS = f"""{VALID_RATINGS},
relevant AS (SELECT DISTINCT user_id, item_id FROM valid),
scores AS (SELECT user_id, item_id, {SCORE} AS score FROM user_factors u, movie_factors m),
ranked AS (
    SELECT scores.*, relevant.item_id IS NOT NULL AS is_rated,
           row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id)::INT AS position
    FROM scores LEFT JOIN relevant USING (user_id, item_id))"""

_NUMBER_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
_RAW_FEATURES = f"[{', '.join(feature_names())}]"


def parse_finite_number(expr: str) -> str:
    """Build SQL that parses a string as a finite double, returning null if it is invalid."""
    number = f"try_cast(trim({expr}) AS DOUBLE)"
    return f"if(regexp_full_match({expr}, '{_NUMBER_PATTERN}') AND isfinite({number}), {number}, NULL)"


def clean_numbers(list_expr: str) -> str:
    """Build SQL that parses a list of quoted strings as numbers, using 0 for invalid values."""
    unquoted = """replace(text, '"', '')"""
    return f"[coalesce({parse_finite_number(unquoted)}, 0) FOR text IN {list_expr}]"


POINTS = f"""
points AS MATERIALIZED (
    SELECT line_no, try_cast(replace(label, '"', '') AS INT) AS label,
           coalesce(replace(category, '"', ''), '?') AS category,
           {clean_numbers(_RAW_FEATURES)} AS features
    FROM labeled_pages WHERE replace(labeled_pages.label, '"', '') IN ('0', '1')),
cells AS MATERIALIZED (
    SELECT line_no, label, slot, 'f' || slot AS feature, features[slot + 1] AS value
    FROM points, range({len(feature_names())}) slots(slot))"""

NEW_CELLS = f"""
new_pages AS (SELECT DISTINCT line_no, string_split(line, chr(9)) AS fields FROM page_lines),
new_cells AS (
    SELECT line_no, unnest(range(22)) AS slot, unnest({clean_numbers("fields[5:26]")}) AS value
    FROM new_pages WHERE len(fields) = 27)"""

MEAN_AND_VARIANCE = """avg(value) AS mean,
           CASE WHEN min(value) < max(value) THEN var_samp(value) ELSE 0 END AS variance"""
STANDARDISED = "CASE WHEN variance > 0 THEN (value - mean) / sqrt(variance) ELSE 0 END"


def curve_areas(scores_table: str) -> str:
    """Build an ``areas`` CTE with PR AUC and ROC AUC per ``curve`` from labels and scores."""
    return f"""
thresholds AS (
    SELECT curve, score,
           sum(sum(label)) OVER down AS tp, sum(sum(1 - label)) OVER down AS fp,
           sum(sum(label)) OVER whole AS positives, sum(sum(1 - label)) OVER whole AS negatives
    FROM {scores_table} GROUP BY curve, score
    WINDOW down AS (PARTITION BY curve ORDER BY score DESC), whole AS (PARTITION BY curve)),
rates AS (
    SELECT *, tp / positives AS recall, fp / negatives AS fallout, tp / (tp + fp) AS prec
    FROM thresholds),
strips AS (
    SELECT *,
           (recall - lag(recall, 1, 0) OVER down) * (prec + lag(prec, 1, 1) OVER down) / 2 AS pr,
           (fallout - lag(fallout, 1, 0) OVER down) * (recall + lag(recall, 1, 0) OVER down) / 2
               AS roc
    FROM rates WINDOW down AS (PARTITION BY curve ORDER BY score DESC)),
areas AS (
    SELECT curve, count(*) AS n_thresholds,
           sum(pr) FILTER (positives > 0 AND negatives > 0) AS area_pr,
           sum(roc) FILTER (positives > 0 AND negatives > 0) AS area_roc
    FROM strips GROUP BY curve)"""
