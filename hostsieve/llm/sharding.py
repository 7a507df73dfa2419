"""Two-pass external shuffle into shards, using only DataFrame operations.

The first pass partitions rows by a seeded hash into buckets that fit in a task's memory. The second
applies a Fisher-Yates shuffle to each bucket and writes it. The concatenated buckets form a uniformly
random permutation of the corpus, which is split into shards of equal length. Texts are shuffled once.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostsieve.llm.documents import find_duplicate_keys, text_or_empty
from hostsieve.llm.prefix_sums import with_prefix_sum
from hostsieve.runtime import checkpoint

BUCKET_BYTES = 128 * 2**20

# Use smaller buckets for a small corpus to maintain parallelism.
_SMALL_BUCKET_BYTES = 16 * 2**20
_MAX_SMALL_BUCKETS = 4096
_ROW_OVERHEAD_BYTES = 256
_BUCKETS_PER_SUM = 1024


def shuffle_into_shards(
    docs: DataFrame, num_shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Assign each row a `shard` and a `slot` within it, both zero-based. Shard sizes differ by at most one row.

    All rows are kept, including those without `doc_id` or text and duplicates, which a mixed corpus contains
    on purpose. The order depends only on the ids and the seed, unless there are duplicate ids: rows are then
    given unique keys and checkpointed first, so duplicates are shuffled independently. Existing `shard` and
    `slot` columns are replaced and other columns pass through. Empty input returns no rows.
    """
    num_rows, total_bytes = docs.agg(
        F.count("*"), F.sum(F.octet_length(text_or_empty()) + _ROW_OVERHEAD_BYTES)
    ).first()
    num_buckets = _bucket_count(total_bytes or 0, bucket_bytes)
    keyed = docs.drop("shard", "slot").select(
        F.col("doc_id").alias("key"), F.struct("*").alias("row")
    )
    if not find_duplicate_keys(keyed, ["key"]).isEmpty():
        keyed = checkpoint(keyed.withColumn("key", F.monotonically_increasing_id()))
    bucketed = keyed.withColumn(
        "bucket", F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(num_buckets)).cast("int")
    )

    counts = (
        bucketed.groupBy("bucket")
        .count()
        .withColumn("part", F.floor(F.col("bucket") / _BUCKETS_PER_SUM))
    )
    bucket_offsets = with_prefix_sum(counts, "count", "start", [], ["part", "bucket"])
    permutations = fisher_yates(
        bucket_offsets.repartitionById(num_buckets, "bucket"), seed
    )

    row_index = F.row_number().over(Window.partitionBy("bucket").orderBy("key")) - 1
    indexed = bucketed.repartitionById(num_buckets, "bucket").withColumn(
        "arrival", row_index
    )
    global_position = F.col("start") + F.col("places")[F.col("arrival")]
    positioned = indexed.join(permutations.hint("shuffle_hash"), "bucket").select(
        "row", global_position.alias("place")
    )
    sharded = positioned.withColumn(
        "shard", F.expr(f"cast(place * {num_shards} div {max(num_rows, 1)} as int)")
    )
    shard_offset = F.expr(f"(shard * {num_rows}L + {num_shards - 1}) div {num_shards}")
    return sharded.select(
        "row.*", "shard", (F.col("place") - shard_offset).alias("slot")
    )


def write_shards(
    docs: DataFrame,
    path: str,
    num_shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write the output of `shuffle_into_shards` to the new directory `path` and return the written rows.

    Each shard is a directory of Parquet files. Reading them by part number yields the rows in slot order.
    """
    sharded = shuffle_into_shards(docs, num_shards, seed, bucket_bytes)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)


def fisher_yates(buckets: DataFrame, seed: int) -> DataFrame:
    """Given one row per `bucket`, add a `places` array with the shuffled position of each of its `count` rows.

    Step i of the shuffle swaps row i with a random position in [0, i]. Spark arrays are immutable,
    so the swaps are traced instead of applied in place, with the same result: row i stays at its
    drawn position until a later step j draws that position and moves it to position j, where the
    same can happen again.
    """
    step = F.col("step")
    steps = buckets.withColumn(
        "step", F.explode(F.sequence(F.lit(0), (F.col("count") - 1).cast("int")))
    )
    # Step i writes two positions: the new row goes to the drawn position, and the displaced row to position i.
    writes = steps.withColumn("own", F.explode(F.array(F.lit(False), F.lit(True))))
    writes = writes.withColumn(
        "filled", F.when(F.col("own"), step).otherwise(draw_swap_index(step, seed))
    )
    next_draw = F.lead(step).over(
        Window.partitionBy("bucket", "filled").orderBy(step, "own")
    )
    moves = writes.withColumn(
        "move", F.struct(step, "filled", next_draw.alias("moved_to"))
    )

    def collect_moves(condition: Column) -> Column:
        return F.sort_array(F.collect_list(F.when(condition, F.col("move"))))

    grouped = moves.groupBy(*buckets.columns).agg(
        collect_moves(~F.col("own")).alias("new"),
        collect_moves(F.col("own")).alias("old"),
    )
    next_positions = F.transform(
        "old", lambda move: F.coalesce(move.moved_to, move.filled)
    )
    doubling_rounds = F.sequence(F.lit(0), F.floor(F.log2("count")))
    positions = F.aggregate(
        doubling_rounds,
        next_positions,
        lambda pointers, _: F.transform(pointers, lambda position: pointers[position]),
        lambda final_positions: F.transform(
            "new", lambda move: F.coalesce(final_positions[move.moved_to], move.filled)
        ),
    )
    return grouped.select(*buckets.columns, positions.alias("places"))


def draw_swap_index(step: Column, seed: int) -> Column:
    """Return the pseudorandom swap index in [0, `step`] for this step of the bucket's shuffle."""
    return F.pmod(F.xxhash64("bucket", step, F.lit(seed)), step + 1).cast("int")


def _bucket_count(total_bytes: int, bucket_bytes: int) -> int:
    min_parallelism = min(
        math.ceil(total_bytes / _SMALL_BUCKET_BYTES), _MAX_SMALL_BUCKETS
    )
    return max(math.ceil(total_bytes / bucket_bytes), min_parallelism, 1)
