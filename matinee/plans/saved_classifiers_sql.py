"""DuckDB reference queries for the predictions of saved classifiers."""

from matinee.plans.classifiers_sql import (
    BAYES_MODEL,
    GRADIENT_DESCENT,
    bayes_predictions,
)
from matinee.plans.inputs_sql import NEW_CELLS, STANDARDISED
from matinee.plans.programs_sql import CATEGORY_LOGISTIC

APPLY_SAVED_CATEGORY_MODEL = f"""
WITH {CATEGORY_LOGISTIC}, {NEW_CELLS},
new_categories AS (
    SELECT line_no, replace(fields[4], '"', '') AS category FROM new_pages WHERE len(fields) = 27),
new_encoded AS (
    SELECT line_no, 'f' || slot AS slot, value FROM new_cells
    UNION ALL
    SELECT line_no, 'category=' || name, (category = name)::DOUBLE
    FROM new_categories, (SELECT DISTINCT category AS name FROM points)),
new_margins AS (
    SELECT line_no, sum({STANDARDISED} * weight) AS margin
    FROM new_encoded JOIN spread USING (slot) JOIN fitted USING (slot) GROUP BY line_no)
SELECT line_no, category, category NOT IN (SELECT category FROM points) AS is_unseen,
       1 / (1 + exp(least(-margin, 700))) AS probability, (margin > 0)::INT AS prediction
FROM new_categories JOIN new_margins USING (line_no)
"""

# The decision tree is excluded because its split thresholds can vary.
LINEAR_AND_BAYES_PREDICTIONS = f"""
WITH {BAYES_MODEL}, {NEW_CELLS},
x AS MATERIALIZED (SELECT * FROM (VALUES ('logistic'), ('svm')) models(model), cells), {GRADIENT_DESCENT},
linear AS (
    SELECT line_no, (sum(value * weight) FILTER (model = 'logistic') > 0)::INT AS logistic,
           (sum(value * weight) FILTER (model = 'svm') > 0)::INT AS svm
    FROM new_cells JOIN fitted USING (slot) GROUP BY line_no)
SELECT line_no, logistic, svm, prediction AS naive_bayes
FROM linear JOIN ({bayes_predictions("new_cells")}) USING (line_no)
"""
