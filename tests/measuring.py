"""Count input and shuffle records using the task metrics in Spark's in-memory status store."""

from collections.abc import Callable

from pyspark.sql import SparkSession


def rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count the rows read from files during ``action``. No other jobs may run concurrently."""
    return sum(collect_stage_metric(spark, action, "inputRecords"))


def rows_shuffled(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count the shuffle records written by all tasks during ``action``."""
    return sum(collect_stage_metric(spark, action, "shuffleWriteRecords"))


def collect_stage_metric(
    spark: SparkSession, action: Callable[[], object], metric: str
) -> list[int]:
    """Run ``action`` and return the value of ``metric`` for each Spark stage it triggers."""
    context = spark.sparkContext._jsc.sc()

    def iter_stages() -> list:
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        return (
            context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )

    stages_desc = iter_stages()
    baseline_stage_id = stages_desc.next().stageId() if stages_desc.hasNext() else -1
    action()
    values, stages_desc = [], iter_stages()
    while (
        stages_desc.hasNext()
        and (stage := stages_desc.next()).stageId() > baseline_stage_id
    ):
        values.append(getattr(stage, metric)())
    return values
