"""Prepare training examples: validate labels, add dataset names and assign train/validation splits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostsieve.conventions import (
    DATASET,
    MAX_LENGTHS,
    NAME_KIND,
    NAME_LENGTH,
    SEED,
    VALIDATION_FRACTION,
)
from hostsieve.functions.logits import has_valid_label
from hostsieve.operators.sampling import train_val_split
from hostsieve.operators.splits import with_split_flags
from hostsieve.runtime import checkpoint
from hostsieve.sources.tables import write_table


def dataset_name() -> Column:
    """Return 'KIND/TASK', escaped for use as a log or model path prefix."""
    return F.concat_ws(
        "/",
        *[
            F.regexp_replace(F.url_encode(name), r"\A(?=[._]|\z)", "~")
            for name in ("kind", "task")
        ],
    )


def dataset_names(examples: DataFrame) -> list[str]:
    """Return the sorted distinct dataset names, one per model to train."""
    return sorted(
        row.dataset for row in examples.select("dataset").distinct().collect()
    )


def configured_length(dataset: str) -> int | None:
    """Return a dataset's maximum input length in tokens, or None if no limit is configured."""
    kind, task = dataset.split("/")
    return NAME_LENGTH if kind == NAME_KIND else MAX_LENGTHS.get(task, {}).get(kind)


def filter_labelled_examples(texts: DataFrame, output: str) -> DataFrame:
    """Return the rows labelled 0 or 1 with a `dataset` column, and quarantine the rest in `bad_labels`."""
    write_table(
        texts.filter(~has_valid_label()),
        f"{output}/bad_labels",
        DATASET,
        only_these_partitions=True,
    )
    return texts.filter(has_valid_label()).withColumn("dataset", dataset_name())


def split_at_random(
    texts: DataFrame,
    output: str,
    val_fraction: float = VALIDATION_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Randomly hold out `val_fraction` of each dataset, stratified by label for domain name datasets."""
    labelled = filter_labelled_examples(texts, output)
    return train_val_split(
        labelled, "example_id", DATASET, val_fraction, F.col("kind") == NAME_KIND, seed
    )


def apply_stored_splits(texts: DataFrame, splits: DataFrame, output: str) -> DataFrame:
    """Split examples by the stored split indices. An example in both splits is assigned to validation only."""
    matched = with_split_flags(filter_labelled_examples(texts, output), splits).filter(
        "is_train OR is_val"
    )
    return checkpoint(
        matched.withColumn("split_name", F.expr("IF(is_val, 'val', 'train')")).drop(
            "is_train", "is_val"
        )
    )
