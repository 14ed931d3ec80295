"""DuckDB reference queries for the classifier programs."""

from matinee.plans.classifiers_sql import GRADIENT_DESCENT, SCALED_LOGISTIC, quality
from matinee.plans.inputs_sql import POINTS, MEAN_AND_VARIANCE, STANDARDISED

CATEGORY_LOGISTIC = f"""{POINTS},
encoded AS (
    SELECT line_no, label, feature AS slot, value FROM cells
    UNION ALL
    SELECT line_no, label, 'category=' || name, (category = name)::DOUBLE
    FROM points, (SELECT DISTINCT category AS name FROM points)),
spread AS (SELECT slot, {MEAN_AND_VARIANCE} FROM encoded GROUP BY slot),
x AS MATERIALIZED (
    SELECT 'logistic' AS model, line_no, label, slot, {STANDARDISED} AS value
    FROM encoded JOIN spread USING (slot)),
{GRADIENT_DESCENT}"""

PAGE_CLASSIFIER_RUN = f"""
WITH {CATEGORY_LOGISTIC}
SELECT slot AS feature, weight, n_rows, n_correct, accuracy FROM fitted, {quality("predicted")}
"""

SCALED_LOGISTIC_RUN = f"""
WITH {SCALED_LOGISTIC},
vectors AS (
    SELECT list(mean ORDER BY slot) AS means, list(variance ORDER BY slot) AS variances,
           list(weight ORDER BY slot) AS weights
    FROM spread JOIN fitted USING (slot))
SELECT n_rows, means, variances, weights, n_correct, accuracy, area_pr, area_roc
FROM vectors, {quality("predicted")}
"""
