"""Publish the standard reports as Parquet tables, one directory per report."""

import json
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlake import defaults
from peerlake.reports import attendance, outcomes, points, progress, recommendations
from peerlake.runtime.concurrent import run_concurrently
from peerlake.runtime.files import Folder
from peerlake.runtime.scratch import scratch_scope
from peerlake.schema import STORED_TABLES
from peerlake.sources.tables import Tables

Parameters = Mapping[str, Mapping[str, Any]]

REPORTS: dict[str, Callable[..., DataFrame]] = {
    report.__name__: report
    for report in (
        points.net_transfers,
        progress.completed_tasks,
        attendance.stayed_all_day,
        points.points_balance,
        points.points_balance_from_net,
        progress.top_task_per_day,
        progress.block_completers,
        recommendations.recommended_reviewers,
        progress.block_participation,
        outcomes.birthday_checks,
        progress.passed_two_not_third,
        progress.prerequisite_depth,
        outcomes.lucky_days,
        progress.top_xp_peer,
        attendance.early_arrivers,
        attendance.frequent_leavers,
        attendance.early_entry_share,
    )
}

DEFAULT_PARAMETERS: Parameters = {
    "stayed_all_day": {"day": defaults.ATTENDANCE_DAY},
    "block_completers": {"block": defaults.BLOCK},
    "block_participation": {"block1": defaults.BLOCK, "block2": defaults.OTHER_BLOCK},
    "passed_two_not_third": {
        "task1": defaults.FIRST_TASK,
        "task2": defaults.SECOND_TASK,
        "task3": defaults.THIRD_TASK,
    },
    "lucky_days": {"n": defaults.LUCKY_CHECKS},
    "early_arrivers": {"before": defaults.EARLY_BEFORE_S, "n": defaults.EARLY_ENTRIES},
    "frequent_leavers": {
        "days": defaults.LEAVERS_DAYS,
        "times": defaults.LEAVERS_TIMES,
        "as_of": defaults.LEAVERS_AS_OF,
    },
}

_PARAMETERS_FILE = "_parameters.json"


def publish_reports(
    tables: Tables,
    output_dir: str,
    names: Sequence[str] | None = None,
    parameters: Parameters | None = None,
) -> DataFrame:
    """Write the named reports (all by default) to ``output_dir/<name>`` and return row counts.

    ``parameters`` overrides defaults by report and parameter name. Each report is written to a
    hidden staging directory and renamed on completion. A rerun into the same output directory only
    adds the missing reports, and raises if an existing one was published with different parameters.
    """
    names, parameters = list(dict.fromkeys(names or REPORTS)), parameters or {}
    if unknown := {*names, *parameters} - REPORTS.keys():
        raise ValueError(f"unknown reports: {', '.join(sorted(unknown))}")
    # Open every table up front to pin its file listing, so all reports read the same snapshot.
    snapshot = Tables.of(**{name: tables[name] for name in STORED_TABLES})
    spark = snapshot.peers.sparkSession
    destination = Folder(spark, output_dir)

    def publish(name: str) -> None:
        arguments = {**DEFAULT_PARAMETERS.get(name, {}), **parameters.get(name, {})}
        arguments_json = json.dumps(arguments, default=str, sort_keys=True)
        if not destination.has(name):
            staging_dir = f"_draft-{name}-{uuid4().hex}"
            with scratch_scope():
                REPORTS[name](snapshot, **arguments).write.parquet(
                    f"{destination.path}/{staging_dir}"
                )
            destination.publish_text(
                f"{staging_dir}/{_PARAMETERS_FILE}", arguments_json
            )
            destination.rename(staging_dir, name)
        elif destination.read_text(f"{name}/{_PARAMETERS_FILE}") != arguments_json:
            raise ValueError(
                f"{destination.path}/{name} was published with other parameters"
            )

    run_concurrently(spark, [partial(publish, name) for name in names])
    return _row_counts(spark, destination.path, names)


def _row_counts(
    spark: SparkSession, output_dir: str, names: Sequence[str]
) -> DataFrame:
    """Count the rows of each published table in a single scan that reads no data columns."""
    df = spark.read.schema("absent int").parquet(
        *(f"{output_dir}/{name}" for name in names)
    )
    zero_counts = spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(names))), F.lit(0)
    )
    return (
        df.selectExpr(
            "split_part(_metadata.file_path, '/', -2) AS report", "1 AS counted"
        )
        .union(zero_counts)
        .groupBy("report")
        .agg(F.expr("sum(counted) AS row_count"))
    )
