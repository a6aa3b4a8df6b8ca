"""Entry points for running the analytics queries on a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from peerlake import defaults
from peerlake.analytics import campus, peers, planning, reviewing, study
from peerlake.sources.folders import read_tables


def peer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per peer."""
    return peers.peer_profile(read_tables(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active peers per month for each monthly cohort."""
    return peers.cohort_retention(read_tables(spark, data_dir))


def task_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attempts, passes and failures per task."""
    return study.task_difficulty(read_tables(spark, data_dir))


def block_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each peer's progress in the blocks they have started."""
    return study.block_progress(read_tables(spark, data_dir))


def xp_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank peers by cumulative XP for each month."""
    return study.xp_leaderboard(read_tables(spark, data_dir))


def prerequisite_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find checks taken before the prerequisite was completed."""
    return study.prerequisite_violations(read_tables(spark, data_dir))


def unlocked_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each peer's unlocked, incomplete tasks."""
    return study.unlocked_tasks(read_tables(spark, data_dir))


def prerequisite_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all direct and transitive prerequisites of each task."""
    return study.prerequisite_closure(read_tables(spark, data_dir))


def reviewer_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review counts, verdict counts and median duration per reviewer."""
    return reviewing.reviewer_scorecard(read_tables(spark, data_dir))


def points_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each peer's daily running balance of points."""
    return reviewing.points_history(read_tables(spark, data_dir))


def friend_review_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-task pass rates for reviews by friends and non-friends."""
    return reviewing.friend_review_bias(read_tables(spark, data_dir))


def campus_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair badge entries with their exits."""
    return campus.campus_visits(read_tables(spark, data_dir))


def campus_peak_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak campus occupancy per day."""
    return campus.campus_peak_occupancy(read_tables(spark, data_dir))


def review_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each of the two peers was on campus when their review started."""
    return campus.review_presence(read_tables(spark, data_dir))


def attendance_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each peer's longest streak of consecutive days on campus."""
    return campus.attendance_streaks(read_tables(spark, data_dir))


def friends_time_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time that each pair of friends overlapped on campus."""
    return campus.friends_time_together(read_tables(spark, data_dir))


def gate_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly swipes per gate and flag hours far below the baseline."""
    return campus.gate_outages(read_tables(spark, data_dir))


def overlapping_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reviews that overlap another review by the same reviewer."""
    return reviewing.overlapping_reviews(read_tables(spark, data_dir))


def task_completion_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each task's cumulative completion rate by days since it was unlocked."""
    return study.task_completion_curves(read_tables(spark, data_dir))


def assign_reviewers(
    spark: SparkSession,
    data_dir: str,
    capacity: int = 1,
    on_campus_since: date = defaults.ON_CAMPUS_SINCE,
) -> DataFrame:
    """Assign pending checks to reviewers with no conflict of interest, oldest first."""
    return planning.assign_reviewers(
        read_tables(spark, data_dir), capacity, on_campus_since
    )


def common_study_paths(
    spark: SparkSession, data_dir: str, min_peers: int = 5, min_percent: int = 1
) -> DataFrame:
    """Find frequent sequences of started blocks and their continuation rates."""
    return planning.common_study_paths(
        read_tables(spark, data_dir), min_peers, min_percent
    )
