"""DuckDB reference queries for the page feature jobs."""

from matinee.plans.inputs_sql import (
    POINTS,
    MEAN_AND_VARIANCE,
    STANDARDISED,
    curve_areas,
)

LABELED_POINTS = f"""
WITH {POINTS}
SELECT line_no, label, features, [greatest(x, 0) FOR x IN features] AS nonnegative_features
FROM points
"""

CATEGORY_INDEX = """
WITH cleaned AS (SELECT coalesce(replace(category, '"', ''), '?') AS category FROM labeled_pages)
SELECT category, (row_number() OVER (ORDER BY category) - 1)::INT AS category_index,
       count(*) AS n_rows
FROM cleaned GROUP BY category
"""

CATEGORY_FEATURE_VECTORS = f"""
WITH {POINTS},
layout AS (SELECT list_sort(list(DISTINCT category)) AS names FROM points)
SELECT line_no, label, category,
       [(name = category)::DOUBLE FOR name IN names] || features AS features
FROM points, layout
"""

FEATURE_SUMMARY = f"""
WITH {POINTS}
SELECT feature, count(*) AS n_rows, {MEAN_AND_VARIANCE},
       min(value) AS min_value, max(value) AS max_value, count(*) FILTER (value <> 0) AS n_nonzero,
       sum(abs(value)) AS norm_l1, sqrt(sum(value * value)) AS norm_l2
FROM cells GROUP BY feature
"""

STANDARDIZED_FEATURES = f"""
WITH {POINTS},
spread AS (SELECT slot, {MEAN_AND_VARIANCE} FROM cells GROUP BY slot)
SELECT line_no, label, list({STANDARDISED} ORDER BY slot) AS features
FROM cells JOIN spread USING (slot) GROUP BY line_no, label
"""

FEATURE_CURVE_AREAS = f"""
WITH {POINTS},
{curve_areas("(SELECT feature AS curve, label, value AS score FROM cells)")}
SELECT curve AS feature, n_thresholds, area_pr, area_roc FROM areas
"""
