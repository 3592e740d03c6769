"""DuckDB SQL stating what the training-log jobs return."""

from tubetally.operators.training import SERIES

LATEST = """
SELECT * FROM train_logs
QUALIFY row_number() OVER (PARTITION BY run_id, epoch ORDER BY logged_at DESC, time DESC) = 1
"""

METRIC_HISTORY_SQL = f"""
SELECT run_id, epoch, train_box_loss AS box_loss, train_cls_loss AS cls_loss, train_dfl_loss AS dfl_loss,
       precision_b AS precision, recall_b AS recall, map50_b AS map50, map50_95_b AS map50_95
FROM ({LATEST})
"""

BEST_CHECKPOINTS_SQL = f"""
WITH m AS (SELECT run_id, epoch, CASE WHEN val_box_loss::VARCHAR ILIKE '%nan' THEN NULL ELSE val_box_loss END AS m FROM ({LATEST})),
f AS (SELECT *, min(m) OVER (PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM m),
g AS (SELECT *, m IS NOT NULL AND (prior IS NULL OR m < prior) AS imp FROM f),
h AS (
  SELECT *, epoch - coalesce(max(CASE WHEN imp THEN epoch END) OVER (PARTITION BY run_id ORDER BY epoch
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS since
  FROM g
)
SELECT run_id, max(CASE WHEN imp THEN epoch END) AS best_epoch,
       min(m) AS best_value,
       (count(*) FILTER (WHERE imp))::INT AS n_improved,
       min(CASE WHEN since >= 100 THEN epoch END) AS stop_epoch,
       max(epoch) AS last_epoch
FROM h GROUP BY run_id
"""

EPOCH_SECONDS = f"""
SELECT *, CASE WHEN lag(epoch) OVER w IS NULL THEN time ELSE time - lag(time) OVER w END AS epoch_seconds
FROM ({LATEST}) WINDOW w AS (PARTITION BY run_id ORDER BY epoch)
"""

_NAMES = ", ".join(f"'{s}'" for s in SERIES)
_VALUES = ", ".join(SERIES)

TRAINING_CURVES_SQL = f"""
SELECT run_id, epoch, unnest([{_NAMES}]) AS series, unnest([{_VALUES}]) AS value, epoch_seconds
FROM ({EPOCH_SECONDS})
"""


def _clean(col: str) -> str:
    return f"CASE WHEN {col}::VARCHAR ILIKE '%nan' THEN NULL ELSE {col} END"


RUN_SUMMARY_SQL = f"""
WITH e AS ({EPOCH_SECONDS}),
s AS (
  SELECT run_id, count(*)::INT AS n_epochs, max(epoch) AS last_epoch, arg_max_null(time, epoch) AS total_time,
         avg(epoch_seconds) AS mean_epoch_s, min(epoch_seconds) AS min_epoch_s, max(epoch_seconds) AS max_epoch_s,
         first(epoch ORDER BY epoch_seconds, epoch) FILTER (WHERE epoch_seconds IS NOT NULL) AS fastest_epoch,
         first(epoch ORDER BY epoch_seconds DESC, epoch) FILTER (WHERE epoch_seconds IS NOT NULL) AS slowest_epoch,
         arg_max_null(map50_b, epoch) AS final_map50, arg_max_null(map50_95_b, epoch) AS final_map50_95,
         max({_clean('precision_b')}) AS best_precision, max({_clean('recall_b')}) AS best_recall,
         max({_clean('map50_b')}) AS best_map50, max({_clean('map50_95_b')}) AS best_map50_95
  FROM e GROUP BY run_id
)
SELECT s.*, (SELECT min(e.epoch) FROM e WHERE e.run_id = s.run_id AND {_clean('e.map50_95_b')} = s.best_map50_95)
       AS best_map50_95_epoch
FROM s
"""
