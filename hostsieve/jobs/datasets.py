"""Build labelled training sets from raw domain lists and record exports.

Each task writes to its own output subdirectory, so a rerun overwrites only that task's
files: the shuffled CSV files in `examples` and the build reports alongside them.
"""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostsieve.conventions import BENIGN_FEED, BENIGN_NAME_FEEDS, DATASET, SEED
from hostsieve.operators import rendering
from hostsieve.operators.fields import compare_exports, record_fields, with_tasks
from hostsieve.operators.missingness import decide_drops, remaining_fields, survives
from hostsieve.operators.sampling import (
    mark_balanced,
    mark_sampled,
    number_randomly,
    sample_exactly,
    shuffled,
)
from hostsieve.runtime import checkpoint, concurrently
from hostsieve.sources.csv_files import write_csv
from hostsieve.sources.tables import write_table

# Maximum number of domain names sampled from each benign feed.
BENIGN_QUOTA = 50_000


class RecordDataset(NamedTuple):
    """The written `examples` as (task, line_id, label, input_string), the dropped fields and the render options."""

    examples: DataFrame
    dropped_fields: DataFrame
    rendering: dict


def build_name_datasets(
    domain_lists: DataFrame,
    tasks: Sequence[str],
    output: str,
    quota: int = BENIGN_QUOTA,
    seed: int = SEED,
) -> DataFrame:
    """Sample a class-balanced set of domain names per task, with equal counts from each benign feed.

    Returns all candidate rows, with `drawn` flagging those that were sampled and written.
    """
    num_feeds = len(BENIGN_NAME_FEEDS)

    def get_sample_size(_: Column, count_where: Callable[[Column], Column]) -> Column:
        benign_counts = [
            count_where(F.col("feed") == feed) for feed in BENIGN_NAME_FEEDS
        ]
        rows_per_feed = F.least(
            F.lit(quota),
            *benign_counts,
            F.floor(count_where(F.expr("feed = task")) / num_feeds),
        )
        return rows_per_feed * F.expr(f"IF(feed = task, {num_feeds}, 1)")

    candidates = with_tasks(
        domain_lists.select("entry_id", "feed", "domain_name"), tasks, BENIGN_NAME_FEEDS
    )
    flagged = mark_sampled(
        candidates, "entry_id", ["task"], get_sample_size, ["feed"], seed
    )
    sampled = checkpoint(flagged.filter("drawn"))
    concurrently(
        flagged.sparkSession,
        _build_sample_writers(sampled, tasks, "entry_id", "domain_name", output, seed),
    )
    return flagged


def build_geo_datasets(
    geo_lines: DataFrame, tasks: Sequence[str], output: str, seed: int = SEED
) -> DataFrame:
    """Render Geo-IP records and downsample each task's majority class to the size of its minority class.

    Returns all candidate rows, with `drawn` flagging those that were sampled and written.
    """
    lines = geo_lines.filter(F.col("feed").isin(BENIGN_FEED, *tasks))
    rendered = with_tasks(
        checkpoint(
            rendering.clear_valid_raw_lines(rendering.render_lines(lines, "geo"))
        ),
        tasks,
    )
    flagged = mark_balanced(
        rendered.filter("line_class = 'record'"), "line_id", ["task"], seed, "drawn"
    )

    writers = _build_sample_writers(
        flagged.filter("drawn"), tasks, "line_id", "input_string", output, seed
    )
    for task in tasks:
        bad_lines = rendering.select_quarantined_lines(
            rendered.filter(F.col("task") == task)
        )
        writers.append(partial(write_table, bad_lines, f"{output}/{task}/quarantine"))
    concurrently(flagged.sparkSession, writers)
    return flagged.select("task", "line_id", "label", "input_string", "drawn")


def downsample_benign(
    lines: DataFrame, sample_size: int, seed: int = SEED
) -> DataFrame:
    """Randomly downsample the much larger benign feed to `sample_size` lines, leaving other feeds unchanged."""
    is_benign = F.col("feed") == BENIGN_FEED
    return sample_exactly(
        lines.filter(is_benign), "line_id", ["feed"], sample_size, seed
    ).unionByName(lines.filter(~is_benign))


def build_record_dataset(
    record_lines: DataFrame, kind: str, task: str, output: str, seed: int = SEED
) -> RecordDataset:
    """Render a task's DNS or RDAP records, dropping sparse fields and empty records.

    Scans the input twice: once to select the fields and once to render.
    """
    lines = record_lines.filter(F.col("feed").isin(BENIGN_FEED, task))
    drop_decisions = decide_drops(compare_exports({kind: lines}, [task]))
    retained_fields = remaining_fields(drop_decisions)[kind, task]

    excluded_fields = sorted(
        set(rendering.RENDERED_FIELDS[kind]) - set(retained_fields)
    )
    render_options = {"dropped": excluded_fields, "tidy_contacts": task == "malware"}
    rendered = rendering.render_lines(lines, kind, **render_options)
    # Short-circuit: a rendered field implies a non-empty record, so only the other records are rechecked.
    has_any_field = rendering.has_rendered_field(kind) | survives(
        kind, record_fields(kind), retained_fields
    )
    is_retained = F.when(F.col("line_class") == "record", has_any_field)
    flagged = with_tasks(
        checkpoint(
            rendering.clear_valid_raw_lines(rendered.withColumn("kept", is_retained))
        ),
        [task],
    )

    examples = flagged.filter("kept").select("task", "line_id", "label", "input_string")
    dropped_fields = drop_decisions.filter("dropped").select(
        "field", "decision", "benign_present", "threat_present"
    )
    counts = flagged.groupBy("feed", "label").agg(
        F.expr("count_if(kept) AS written"),
        F.expr("count_if(NOT kept) AS dropped_records"),
        F.expr("count_if(kept IS NULL) AS bad_lines"),
    )
    task_dir = f"{output}/{task}"
    writers = [
        partial(_write_examples, examples, "line_id", "input_string", task_dir, seed),
        partial(write_csv, dropped_fields, f"{task_dir}/dropped_fields"),
        partial(write_csv, counts, f"{task_dir}/counts"),
        partial(
            write_table,
            rendering.select_quarantined_lines(flagged),
            f"{task_dir}/quarantine",
        ),
    ]
    concurrently(lines.sparkSession, writers)
    return RecordDataset(examples, dropped_fields, render_options)


def write_shuffled(texts: DataFrame, output: str, seed: int = SEED) -> DataFrame:
    """Assign `row_no` in random order within each dataset, and write the rows to `sets` sorted by it."""
    numbered = number_randomly(texts, "example_id", DATASET, seed)
    write_table(numbered, f"{output}/sets", DATASET, sort_by=["row_no"])
    return numbered


def _build_sample_writers(
    sampled: DataFrame,
    tasks: Sequence[str],
    key: str,
    text: str,
    output: str,
    seed: int,
) -> list[Callable[[], None]]:
    writers = []
    for task in tasks:
        examples = sampled.filter(F.col("task") == task)
        counts = examples.groupBy("feed", "label").agg(F.count("*").alias("written"))
        writers.append(
            partial(_write_examples, examples, key, text, f"{output}/{task}", seed)
        )
        writers.append(partial(write_csv, counts, f"{output}/{task}/counts"))
    return writers


def _write_examples(
    examples: DataFrame, key: str, text: str, task_dir: str, seed: int
) -> None:
    write_csv(
        shuffled(examples, key, seed).select(text, "label"), f"{task_dir}/examples"
    )
