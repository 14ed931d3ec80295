"""DuckDB reference queries for the final results of the streaming jobs."""

from matinee.plans.classifiers_sql import BAYES_MODEL, bayes_predictions
from matinee.plans.inputs_sql import (
    ERROR_COLUMNS,
    NEW_CELLS,
    PREDICTIONS,
    VALID_RATINGS,
)
from matinee.plans.loading_sql import READ_RATINGS

STREAM_RATING_INGEST = f"""
SELECT delivered_at::DATE AS delivery_day,
       count(*) FILTER (status = 'ok') AS n_accepted,
       count(*) FILTER (status <> 'ok') AS n_rejected,
       count(*) FILTER (epoch_us(delivered_at) - ts::HUGEINT * 1000000 > 86400000000) AS n_late
FROM ({READ_RATINGS}) JOIN (SELECT DISTINCT line_no, delivered_at FROM rating_lines) USING (line_no)
GROUP BY delivery_day
"""

STREAM_USER_RATING_STATS = f"""
WITH {VALID_RATINGS}
SELECT user_id, count(*) AS n_ratings, min(rating) AS min_rating, max(rating) AS max_rating,
       avg(rating) AS mean_rating, max(ts) AS last_ts
FROM valid GROUP BY user_id
"""

STREAM_LATEST_RATINGS = f"""
SELECT user_id, item_id, rating, ts, line_no FROM ({READ_RATINGS}) WHERE status = 'ok'
QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC, line_no DESC) = 1
"""

STREAM_DAILY_RATING_ERROR = f"""
WITH {PREDICTIONS}
SELECT ts - (ts % 86400 + 86400) % 86400 AS day_start, {ERROR_COLUMNS}
FROM predicted WHERE ts IS NOT NULL GROUP BY day_start
"""

STREAM_PAGE_PREDICTIONS = (
    f"WITH {BAYES_MODEL}, {NEW_CELLS} {bayes_predictions('new_cells')}"
)
