"""Size estimates used to skip unnecessary steps for small tables. None forces a broadcast."""

from pyspark.sql import DataFrame

from aforo.sinks.scratch import materialize

_MAX_SMALL_TABLE_TASKS = 8


def is_small(rows: DataFrame) -> bool:
    """Return whether every source table of ``rows`` is within the broadcast threshold.

    This uses file sizes and triggers no job, so it is an estimate, not a bound on memory.
    With ``spark.sql.autoBroadcastJoinThreshold`` set to -1, no table counts as small.
    """
    threshold = rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    leaf_nodes = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        leaf_nodes.apply(index).stats().sizeInBytes()
        for index in range(leaf_nodes.size())
    )
    return all(int(str(size)) <= threshold for size in sizes)


def will_be_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate for the result is within the broadcast threshold."""
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        int(str(estimated_bytes))
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize a result with large inputs, so it is computed once and has its own size stats."""
    return rows if is_small(rows) else materialize(rows)


def spread(rows: DataFrame, id_col: str) -> DataFrame:
    """Repartition a small table across cores so expensive parsing does not run in a single task.

    A large table already has enough splits and is returned unchanged, without a shuffle.
    """
    if not is_small(rows):
        return rows
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(min(parallelism, _MAX_SMALL_TABLE_TASKS), id_col)


def shuffle_partitions(rows: DataFrame) -> int:
    return rows.sparkSession._jconf.numShufflePartitions()
