"""Read tables as Structured Streaming file sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from peerlake.runtime.files import Folder
from peerlake.runtime.scratch import output_folder
from peerlake.schema import SCHEMAS
from peerlake.sources.csv_export import current_export, new_export
from peerlake.sources.warehouse import ADDED_PREFIX, Snapshot, Warehouse

# Cap the micro-batch size to limit the work lost to a failure while processing a backlog.
FILE_SOURCE_OPTIONS = {"maxBytesPerTrigger": str(256 * 2**30)}


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table's existing rows and later appends, using its declared schema.

    A data directory is read as Parquet files. A warehouse is read starting at its latest version,
    so resumable streams should use ``Sink.follow``, which persists the starting version.
    """
    snapshot = Warehouse(spark, data_dir).snapshot()
    if snapshot.version:
        return stream_from_snapshot(snapshot, name, output_folder(spark, "stream"))
    if not Folder(spark, data_dir).has("."):
        raise FileNotFoundError(f"no data folder or warehouse at {data_dir}")
    # A glob lets the path match either a single file or a directory that receives new files.
    return (
        _stream_reader(spark)
        .schema(SCHEMAS[name])
        .parquet(f"{data_dir}/{{{name}.parquet}}")
    )


def stream_from_snapshot(snapshot: Snapshot, name: str, staging_dir: str) -> DataFrame:
    """Stream a table's rows as of ``snapshot``, plus the rows appended by later commits.

    Superseded directories are skipped so deleted rows do not reappear. If upserts prevent reading
    the table as plain files, its merged rows are materialized once in ``staging_dir``.
    """
    if not snapshot.has_table(name):
        raise FileNotFoundError(f"the warehouse at {snapshot.root} has no table {name}")
    append_globs = _version_globs_after(snapshot.version)
    folders = snapshot.plain_folders(name)
    if folders is not None:
        return _stream_folders(snapshot, name, folders + append_globs)
    try:
        merged_path = current_export(snapshot.spark, staging_dir)
    except FileNotFoundError:
        with new_export(snapshot.spark, staging_dir) as merged_path:
            snapshot[name].write.parquet(merged_path)
    appends_df = _stream_folders(snapshot, name, append_globs)
    return (
        _stream_reader(snapshot.spark)
        .schema(appends_df.schema)
        .parquet(merged_path)
        .union(appends_df)
    )


def stream_appends(snapshot: Snapshot, name: str, after_version: int) -> DataFrame:
    """Stream only the rows appended to a table by commits after ``after_version``."""
    return _stream_folders(snapshot, name, _version_globs_after(after_version))


def _stream_reader(spark: SparkSession) -> DataStreamReader:
    return spark.readStream.options(**FILE_SOURCE_OPTIONS)


def _stream_folders(snapshot: Snapshot, name: str, globs: list[str]) -> DataFrame:
    path_glob = f"{snapshot.root}/{name}/{{{','.join(globs)}}}"
    return snapshot.shape(name).stream(_stream_reader(snapshot.spark), path_glob)


def _version_globs_after(version: int) -> list[str]:
    """Return globs for later versions: those with a higher first differing digit or more digits."""
    digits = str(version)
    same_length_globs = [
        f"{digits[:index]}[{int(digit) + 1}-9]{'?' * (len(digits) - index - 1)}"
        for index, digit in enumerate(digits)
        if digit != "9"
    ]
    return [
        ADDED_PREFIX + glob
        for glob in [*same_length_globs, "?" * (len(digits) + 1) + "*"]
    ]
