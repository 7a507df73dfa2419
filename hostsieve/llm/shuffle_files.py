"""Eager cleanup of large shuffle files, which Spark would otherwise keep until a later garbage collection."""

from pyspark.sql import DataFrame

from hostsieve.runtime import checkpoint


def free_shuffles(df: DataFrame) -> None:
    """Clean up the shuffle dependencies of `df`. Call this after running an action on the same DataFrame instance.

    Only stages in the result's lineage are affected, and these have finished. The session-level shuffle
    cleanup setting also affects stages that adaptive query execution left running, which can stall a cluster.
    """
    df._jdf.queryExecution().toRdd().cleanShuffleDependencies(False)


def checkpoint_and_free(df: DataFrame) -> DataFrame:
    df_copy = df.select("*")
    checkpointed_df = checkpoint(df_copy)
    free_shuffles(df_copy)
    return checkpointed_df
