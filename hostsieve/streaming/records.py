"""Render and score streaming records with exactly-once semantics.

Results and quarantined lines go to two partitions of the same table, so a single write per micro-batch stores both.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostsieve.functions.logits import class_name
from hostsieve.jobs.classifiers import load_render_options
from hostsieve.learning.classifiers import load_classifier
from hostsieve.operators.rendering import (
    select_quarantined_lines,
    render_lines,
    clear_valid_raw_lines,
)
from hostsieve.sources import files
from hostsieve.sources.tables import write_table
from hostsieve.streaming.sinks import read_output, run_stream

_LINES_SCHEMA = (
    "line_id bigint, feed string, line string, line_class string, input_string string, score double, "
    "predicted string, shelf string, kind string"
)


def render_stream(
    streams_by_kind: Mapping[str, DataFrame], output: str, every: str | None = None
) -> None:
    """Render the records of each stream as text and append them to the output table."""
    rendered_dfs = [
        render_lines(lines_df, kind).withColumn("kind", F.lit(kind))
        for kind, lines_df in streams_by_kind.items()
    ]
    writer = _with_output_partition(reduce(DataFrame.union, rendered_dfs)).writeStream
    run_stream(
        writer.format("parquet")
        .partitionBy("shelf", "kind")
        .option("path", f"{output}/lines"),
        output,
        every,
    )


def score_stream(
    lines_df: DataFrame,
    kind: str,
    model_path: str,
    output: str,
    every: str | None = None,
) -> None:
    """Score each record in a stream and append the results. An output directory is pinned to its first model.

    Records are rendered with the same options as the model's training texts, omitting the same fields.
    """
    spark = lines_df.sparkSession
    model_path = files.qualify_path(spark, model_path)
    marker_path = f"{files.qualify_path(spark, output)}/model.txt"
    if not files.exists(marker_path):
        files.write_bytes(marker_path, model_path.encode())
    if (pinned_model_path := files.read_bytes(marker_path).decode()) != model_path:
        raise ValueError(
            f"{output} holds scores of {pinned_model_path}; another model needs another folder"
        )

    classifier = load_classifier(model_path)
    render_options = load_render_options(model_path)
    score = F.when(F.col("line_class") == "record", F.col("score"))
    result_cols = [
        score.alias("score"),
        class_name(score > 0.5).alias("predicted"),
        F.lit(kind).alias("kind"),
    ]

    # Large vocabularies need a join that only works in batch mode. A replayed batch overwrites its previous output.
    def score_and_write_batch(batch_df: DataFrame, batch_id: int) -> None:
        texts_df = render_lines(batch_df, kind, **render_options).withColumnRenamed(
            "input_string", "input_text"
        )
        scored_df = classifier.score(
            texts_df.withColumn("example_id", F.col("line_id"))
        )
        output_df = scored_df.select(
            *lines_df.columns,
            "line_class",
            *result_cols,
            F.lit(str(batch_id)).alias("batch"),
        )
        write_table(
            _with_output_partition(output_df),
            f"{output}/lines",
            ["shelf", "kind", "batch"],
            only_these_partitions=True,
        )

    run_stream(lines_df.writeStream.foreachBatch(score_and_write_batch), output, every)


def read_rendered_records(spark: SparkSession, output: str) -> DataFrame:
    """Read the records written so far by `render_stream`."""
    return _read_output_partition(spark, output, "records").select(
        "kind", "line_id", "feed", "input_string"
    )


def read_scored_records(spark: SparkSession, output: str) -> DataFrame:
    """Read the records written so far by `score_stream`."""
    return _read_output_partition(spark, output, "records").select(
        "line_id", "feed", "score", "predicted"
    )


def bad_lines(spark: SparkSession, output: str) -> DataFrame:
    """Read the lines quarantined by either job, with the rejection reason."""
    return select_quarantined_lines(
        _read_output_partition(spark, output, "quarantine"), "kind"
    )


def _with_output_partition(lines_df: DataFrame) -> DataFrame:
    partition_value = F.when(F.col("line_class") == "record", "records").otherwise(
        "quarantine"
    )
    return clear_valid_raw_lines(lines_df).withColumn("shelf", partition_value)


def _read_output_partition(
    spark: SparkSession, output: str, partition_value: str
) -> DataFrame:
    return read_output(spark, f"{output}/lines", _LINES_SCHEMA).filter(
        F.col("shelf") == partition_value
    )
