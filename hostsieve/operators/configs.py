"""Resolve training job settings from a JSON base configuration and JSON overrides.

Objects are deep-merged; any other override, including null, replaces the earlier value.
The merged document is never materialized: each setting is looked up across the layers.
"""

import json as json_text
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostsieve.conventions import TEXT_COLUMNS
from hostsieve.functions import json_values as json

# Setting name -> (config path, type converter). Every job must define all of these.
REQUIRED_SETTINGS = {
    "kind": ("data.type", json.as_string),
    "task": ("task.task", json.as_string),
    "model_name": ("model.name", json.as_string),
    "data_path": ("data.path", json.as_string),
    "val_split": ("data.val_split", json.as_double),
    "max_length": ("task.max_lengths.<kind>", json.as_int),
    "batch_size": ("train.batch_size", json.as_int),
    "epochs": ("train.epochs", json.as_int),
    "learning_rate": ("train.learning_rate", json.as_double),
    "patience": ("train.patience", json.as_int),
    "ckpt_monitor": ("train.ckpt_monitor", json.as_string),
}
OPTIONAL_SETTINGS = {
    "weight_decay": ("train.weight_decay", json.as_double),
    "warmup_ratio": ("train.warmup_ratio", json.as_double),
    "schedule": ("train.lr_scheduler", json.as_string),
    "tokenizer_strategy": ("model.tokenizer_strategy", json.as_string),
    "ngram_size": ("model.ngram_size", json.as_int),
    "seed": ("seed", json.as_int),
}


def resolve_jobs(jobs: DataFrame, assignments: Sequence[str] = ()) -> DataFrame:
    """Return each job's settings (null if missing or of the wrong type) and any validation error in `problem`.

    `assignments` such as 'train.batch_size=512' override every job's own settings.
    """
    raw_layers = F.array_compact(
        F.array(
            "base_config",
            "overrides",
            *[F.lit(_assignment_to_json(text)) for text in assignments],
        )
    )
    configs = jobs.select(
        "job_id",
        F.transform(raw_layers, lambda text: json.parse(text)["value"]).alias("layers"),
    )
    configs = configs.withColumn(
        "layers", F.when(F.forall("layers", json.is_object), F.col("layers"))
    )
    configs = configs.withColumn(
        "kind", json.as_string(_merged_value(_path_keys(REQUIRED_SETTINGS["kind"][0])))
    )

    settings = REQUIRED_SETTINGS | OPTIONAL_SETTINGS
    paths = F.array(*[_path_keys(path) for path, _ in settings.values()])
    typed_cols = {
        name: convert(F.col("values")[index])
        for index, (name, (_, convert)) in enumerate(settings.items())
    }
    resolved = configs.withColumn(
        "values", F.transform(paths, _merged_value)
    ).withColumns(typed_cols)
    resolved = resolved.withColumn("data_path", _interpolate(F.col("data_path")))

    missing_settings = F.concat_ws(
        ", ", *[F.when(F.isnull(name), name) for name in REQUIRED_SETTINGS]
    )
    error = F.when(
        ~F.col("kind").isin(*TEXT_COLUMNS), F.concat(F.lit("unknown kind "), "kind")
    )
    error = error.when(
        missing_settings != "", F.concat(F.lit("no usable "), missing_settings)
    )
    return resolved.select("job_id", *settings, error.alias("problem"))


def _assignment_to_json(assignment: str) -> str:
    """Convert 'a.b=1' to '{"a": {"b": 1}}'. Values that aren't valid JSON are treated as strings."""
    path, separator, raw_value = assignment.partition("=")
    if not separator:
        raise ValueError(
            f"an override looks like section.name=value, not {assignment!r}"
        )
    try:
        value = json_text.loads(raw_value)
    except ValueError:
        value = raw_value
    for key in reversed(path.split(".")):
        value = {key: value}
    return json_text.dumps(value)


def _path_keys(path: str) -> Column:
    return F.array(
        *[F.col("kind") if key == "<kind>" else F.lit(key) for key in path.split(".")]
    )


def _merged_value(keys: Column) -> Column:
    """Resolve a key path across `layers`. At each level, only objects after the last non-object are merged."""
    empty_array = F.array().cast("array<variant>")

    def get_children(nodes: Column, key: Column) -> Column:
        def merge_layer(acc: Column, node: Column) -> Column:
            child = F.array_compact(F.array(node.try_cast(json.JSON_OBJECT_TYPE)[key]))
            return F.when(json.is_object(node), F.concat(acc, child)).otherwise(
                empty_array
            )

        return F.aggregate(nodes, empty_array, merge_layer)

    return F.try_element_at(F.aggregate(keys, F.col("layers"), get_children), F.lit(-1))


def _interpolate(template: Column) -> Column:
    """Replace each ${dotted.path} placeholder with that string setting, or return null if any is missing."""

    def append_segment(acc: Column, segment: Column) -> Column:
        keys = F.split(F.substring(segment, 3, F.length(segment) - 3), r"\.")
        return F.concat(
            acc,
            F.when(
                segment.startswith("${"), json.as_string(_merged_value(keys))
            ).otherwise(segment),
        )

    return F.aggregate(
        F.regexp_extract_all(template, F.lit(r"\$\{[^}]*\}|[^$]+|\$"), 0),
        F.lit(""),
        append_segment,
    )
