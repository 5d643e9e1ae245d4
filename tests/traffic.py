"""Test helpers for measuring the shuffle and memory usage of Spark stages."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Lower the threshold so small test tables are not auto-broadcast, while prefilters and short lists still qualify.
LOW_BROADCAST_THRESHOLD_CONF = {"spark.sql.autoBroadcastJoinThreshold": "1k"}


@contextmanager
def finished_stages(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with metrics for the stages run during the block, in any thread."""
    scala_context = spark.sparkContext._jsc.sc()
    stages = []

    def iter_stages_newest_first() -> Iterator:
        scala_context.listenerBus().waitUntilEmpty()
        empty_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stage_iterator = (
            scala_context.statusStore()
            .stageList(None, False, False, empty_quantiles, None)
            .iterator()
        )
        while stage_iterator.hasNext():
            yield stage_iterator.next()

    baseline_stage_id = next(
        (stage.stageId() for stage in iter_stages_newest_first()), -1
    )
    yield stages
    for stage in iter_stages_newest_first():
        if stage.stageId() <= baseline_stage_id:
            break
        stages.append(stage)


def sum_shuffle_write_bytes(stages: list) -> int:
    return sum(stage.shuffleWriteBytes() for stage in stages)
