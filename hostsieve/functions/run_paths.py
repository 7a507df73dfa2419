"""Extract run metadata from training log paths of the form 'logs/KIND/TASK_MODEL_TIMESTAMP.csv'."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

STAGES = ("BEST", "FINAL")
CHECKPOINT_SUFFIX = ".pt"


def extract_kind(log_path: Column) -> Column:
    return F.try_element_at(F.split(log_path, "/"), F.lit(-2))


def extract_task(log_path: Column) -> Column:
    """Extract the task name, normalizing the 'phish' used by older logs to 'phishing'."""
    task = _filename_part(log_path, 0)
    return F.when(task == "phish", "phishing").otherwise(task)


def extract_model(log_path: Column) -> Column:
    return _filename_part(log_path, 1)


def get_checkpoint_path(
    log_path: Column, stage: Column, suffix: str = CHECKPOINT_SUFFIX
) -> Column:
    """Map 'logs/X.csv' to 'models/X_STAGE.pt', returning null for any other path format."""
    stem = F.regexp_extract(log_path, r"(?s)^logs/(.*)\.csv\z", 1)
    is_log = log_path.startswith("logs/") & log_path.endswith(".csv")
    return F.when(
        is_log, F.concat(F.lit("models/"), stem, F.lit("_"), stage, F.lit(suffix))
    )


def matches_any(path: Column, patterns: Sequence[str]) -> Column:
    """Check whether the full path matches any pattern, where '*' matches zero or more characters other than '/'."""
    regexes = ["[^/]*".join(map(re.escape, pattern.split("*"))) for pattern in patterns]
    return path.rlike(rf"^(?:{'|'.join(regexes)})\z")


def _filename_part(log_path: Column, index: int) -> Column:
    return F.get(F.split(F.substring_index(log_path, "/", -1), "_"), index)
