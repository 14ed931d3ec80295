"""DuckDB reference queries for the classifier jobs."""

from matinee.plans.inputs_sql import (
    NEW_CELLS,
    POINTS,
    MEAN_AND_VARIANCE,
    STANDARDISED,
    curve_areas,
)


def _step(t: int) -> str:
    return f"""
w{t} AS MATERIALIZED (
    WITH margins AS (
        SELECT model, line_no, label, sum(value * weight) AS margin
        FROM x JOIN w{t - 1} USING (model, slot) GROUP BY ALL),
    residuals AS (
        SELECT model, line_no,
               CASE WHEN model <> 'svm' THEN (1 + tanh(margin / 2)) / 2 - label
                    WHEN (2 * label - 1) * margin < 1 THEN 1 - 2 * label ELSE 0 END AS residual
        FROM margins),
    gradients AS (
        SELECT model, slot, avg(residual * value) AS gradient
        FROM x JOIN residuals USING (model, line_no) GROUP BY ALL),
    moves AS (
        SELECT *, if(done, 0, (gradient + if(model = 'svm', 0.01, 0) * weight) / sqrt({t})) AS move
        FROM w{t - 1} JOIN gradients USING (model, slot))
    SELECT model, slot, moves.weight - move AS weight, if(moves.done, n_steps, {t}) AS n_steps,
           {t} > 1 AND sqrt(sum(move ** 2) OVER one)
               < 0.001 * greatest(1, sqrt(sum((moves.weight - move) ** 2) OVER one)) AS done
    FROM moves WINDOW one AS (PARTITION BY model))"""


# Ten gradient descent steps over a table x (model, line_no, label, slot, value). The model
# named 'svm' uses hinge loss; all others use logistic loss.
GRADIENT_DESCENT = f"""
w0 AS (SELECT DISTINCT model, slot, 0::DOUBLE AS weight, 0 AS n_steps, false AS done FROM x),
{",".join(_step(t) for t in range(1, 11))},
fitted AS (SELECT * FROM w10),
predicted AS (
    SELECT model, line_no, label, sum(value * weight ORDER BY slot) AS margin,
           (margin > 0)::INT AS prediction
    FROM x JOIN fitted USING (model, slot) GROUP BY model, line_no, label)"""

SCALED_LOGISTIC = f"""{POINTS},
spread AS (SELECT slot, {MEAN_AND_VARIANCE} FROM cells GROUP BY slot),
x AS MATERIALIZED (
    SELECT 'logistic' AS model, line_no, label, slot, {STANDARDISED} AS value
    FROM cells JOIN spread USING (slot)),
{GRADIENT_DESCENT}"""

BAYES_MODEL = f"""{POINTS},
priors AS (
    SELECT label AS guess, count(*) AS n_rows,
           ln((count(*) + 1) / sum(count(*) + 1) OVER ()) AS log_prior
    FROM points GROUP BY label),
sums AS (SELECT label AS guess, slot, sum(greatest(value, 0)) + 1 AS total FROM cells GROUP BY ALL),
likelihoods AS (
    SELECT guess, slot, ln(total / sum(total) OVER (PARTITION BY guess)) AS log_weight FROM sums)"""


def bayes_predictions(cells: str) -> str:
    """Build a query for the naive Bayes prediction per ``line_no`` in a table of feature values."""
    return f"""
    SELECT line_no, guess AS prediction
    FROM {cells} JOIN likelihoods USING (slot) JOIN priors USING (guess)
    GROUP BY line_no, guess, log_prior
    QUALIFY row_number() OVER (
        PARTITION BY line_no
        ORDER BY log_prior + sum(greatest(value, 0) * log_weight) DESC, guess) = 1"""


def quality(predictions_table: str) -> str:
    """Build a single-row subquery with the confusion matrix, accuracy, PR AUC and ROC AUC."""
    return f"""(
    SELECT count(*) AS n_rows,
           count(*) FILTER (prediction = 1 AND label = 1) AS tp,
           count(*) FILTER (prediction = 1 AND label = 0) AS fp,
           count(*) FILTER (prediction = 0 AND label = 1) AS fn,
           count(*) FILTER (prediction = 0 AND label = 0) AS tn,
           tp + tn AS n_correct, n_correct / nullif(n_rows, 0) AS accuracy,
           if(tp + fn > 0 AND fp + tn > 0, tp / (tp + fn), NULL) AS r,
           if(tp + fp > 0, tp / (tp + fp), 1) AS p,
           (r * (1 + p) + (1 - r) * (p + (tp + fn) / n_rows)) / 2 AS area_pr,
           (1 + r - fp / (fp + tn)) / 2 AS area_roc
    FROM {predictions_table})"""


def _unscaled_model_query(model: str, columns: str) -> str:
    return f"""
WITH {POINTS}, x AS (SELECT '{model}' AS model, * FROM cells), {GRADIENT_DESCENT}
SELECT {columns} FROM {quality("predicted")}
"""


_METRIC_COLUMNS = "tp, fp, fn, tn, accuracy, area_pr, area_roc"
_FIT_COLUMNS = """n_rows, (SELECT max(n_steps) FROM fitted) AS n_steps,
       (SELECT list(weight ORDER BY slot) FROM fitted) AS weights, n_correct, accuracy"""

LOGISTIC_REGRESSION = _unscaled_model_query("logistic", _FIT_COLUMNS)

LINEAR_SVM = _unscaled_model_query("svm", _FIT_COLUMNS)

COMPARE_LINEAR_MODELS = f"""
SELECT 'logistic' AS model, * FROM ({_unscaled_model_query("logistic", _METRIC_COLUMNS)})
UNION ALL
SELECT 'svm', * FROM ({_unscaled_model_query("svm", _METRIC_COLUMNS)})
"""

NAIVE_BAYES = f"""
WITH {BAYES_MODEL},
hits AS (
    SELECT label AS guess, count(*) FILTER (prediction = label) AS n_correct
    FROM points JOIN ({bayes_predictions("cells")}) USING (line_no) GROUP BY label)
SELECT guess AS label, n_rows, log_prior, list(log_weight ORDER BY slot) AS log_weights, n_correct
FROM priors JOIN likelihoods USING (guess) JOIN hits USING (guess) GROUP BY ALL
"""

NAIVE_BAYES_METRICS = f"""
WITH {BAYES_MODEL},
predicted AS (SELECT * FROM points JOIN ({bayes_predictions("cells")}) USING (line_no))
SELECT {_METRIC_COLUMNS} FROM {quality("predicted")}
"""

LOGISTIC_CURVE_AREAS = f"""
WITH {SCALED_LOGISTIC},
{curve_areas("(SELECT model AS curve, label, round(margin, 9) AS score FROM predicted)")}
SELECT count(*) AS n_rows, count(*) FILTER (label = 1) AS n_positive,
       (SELECT area_pr FROM areas) AS area_pr, (SELECT area_roc FROM areas) AS area_roc
FROM points
"""

LOGISTIC_CROSS_VALIDATION = f"""
WITH {POINTS},
folds AS (SELECT fold::INT AS fold, 'fold ' || fold AS model FROM range(1, 6) numbers(fold)),
blocks AS (SELECT line_no, ntile(5) OVER (ORDER BY line_no) AS block FROM points),
copies AS (SELECT *, block = fold AS is_test FROM cells JOIN blocks USING (line_no), folds),
spread AS (SELECT model, slot, {MEAN_AND_VARIANCE} FROM copies WHERE NOT is_test GROUP BY model, slot),
scaled AS MATERIALIZED (
    SELECT model, line_no, label, slot, is_test, {STANDARDISED} AS value
    FROM copies LEFT JOIN spread USING (model, slot)),
x AS (SELECT * FROM scaled WHERE NOT is_test),
{GRADIENT_DESCENT},
judged AS (
    SELECT model, is_test, (coalesce(sum(value * weight), 0) > 0)::INT = label AS is_correct
    FROM scaled LEFT JOIN fitted USING (model, slot) GROUP BY model, line_no, is_test, label)
SELECT fold, count(*) FILTER (NOT is_test) AS n_train, count(*) FILTER (is_test) AS n_test,
       count(*) FILTER (is_test AND is_correct) AS n_correct,
       n_correct / nullif(n_test, 0) AS accuracy
FROM folds LEFT JOIN judged USING (model) GROUP BY fold
"""

SCORE_NEW_PAGES = f"""
WITH {SCALED_LOGISTIC}, {NEW_CELLS}
SELECT line_no, 1 / (1 + exp(least(-sum({STANDARDISED} * weight), 700))) AS probability,
       (probability > 0.5)::INT AS prediction
FROM new_cells JOIN spread USING (slot) JOIN fitted USING (slot) GROUP BY line_no
"""
