"""DuckDB reference SQL for the final state of the streaming monitors."""

from hostsieve.plans.evaluation_sql import CONFUSION_COUNTS, MARGINS
from hostsieve.plans.runs_sql import BEST_F1_EPOCHS, LAST_REPLAYED_EPOCHS, RUN_EXTENTS

BEST_EPOCHS = f"""
SELECT log_path, epoch AS best_epoch, val_f1, val_acc, last_epoch, minutes
FROM ({RUN_EXTENTS}) LEFT JOIN ({BEST_F1_EPOCHS}) USING (log_path)
"""

EARLY_STOPPING_STATES = f"""
SELECT log_path, stops AS stopped, epoch AS final_epoch, stale_epochs, best_epoch, best_value AS best_loss
FROM ({LAST_REPLAYED_EPOCHS}) WHERE monitor = 'loss' AND patience = 3
"""

MODEL_METRICS = f"""
SELECT model_name, count(*) FILTER ((label IN (0, 1) AND margin IS NOT NULL) IS NOT TRUE) AS skipped,
    {CONFUSION_COUNTS}, coalesce((tp + tn) / nullif(tp + fp + fn + tn, 0), 0) AS accuracy,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM ({MARGINS}) GROUP BY model_name
"""
