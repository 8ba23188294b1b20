"""Persist intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from course_audit.sinks.folders import exists, list_partition_values, write_file

# JobFolder holds a job's state between runs; OutputFolder holds the output of a single run. The CLI
# populates parameters of these types. If unset, the job uses a new subfolder of the shared folder.
type JobFolder = str | None
type OutputFolder = str | None


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder below `spark.checkpoint.dir`. Only a local session may go without one."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder is None and not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="course-audit-"))
    return context.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def job_folder(spark: SparkSession, folder: JobFolder, job_name: str) -> str:
    """Mark `folder` (or a new one) as owned by `job_name` and return it. Raise if another job owns it."""
    folder = folder or new_temp_path(spark, job_name)
    owners = list_partition_values(spark, folder, ".job")
    if not owners:
        write_file(spark, f"{folder}/.job={job_name}", b"")
    elif owners != [job_name]:
        raise ValueError(
            f"{folder} belongs to the job {owners[0]}, and {job_name} needs a folder of its own"
        )
    return folder


def is_owned_by_job(spark: SparkSession, folder: str, job_name: str) -> bool:
    """Return whether `job_folder` has marked `folder` as owned by `job_name`."""
    return exists(spark, f"{folder}/.job={job_name}")


def materialize(frame: DataFrame, narrow: bool = False) -> DataFrame:
    """Write `frame` to Parquet in the shared folder and read it back, so it is computed only once.

    Unlike a checkpoint, a Parquet table gives the optimizer accurate size statistics. A checkpoint
    inherits its plan's size estimate, which grows without bound in iterative self-joins.

    Set `narrow` when the result is much smaller than its input. The output is then coalesced to
    at most one file per core, rather than one small file per task.
    """
    if narrow:
        frame = frame.hint("rebalance").coalesce(
            frame.sparkSession.sparkContext.defaultParallelism
        )
    folder = new_temp_path(frame.sparkSession, "stage")
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def materialize_flagged(
    frame: DataFrame, flag_col: str, folder: str | None = None
) -> tuple[DataFrame, bool]:
    """Materialize `frame` and also return whether `flag_col`, a boolean last column, is true in any row.

    The output is partitioned by the flag, so the check needs no Spark job and filters on it use partition pruning.
    """
    folder = folder or new_temp_path(frame.sparkSession, "stage")
    frame.write.partitionBy(flag_col).parquet(folder)
    materialized_df = frame.sparkSession.read.schema(frame.schema).parquet(folder)
    return materialized_df, exists(frame.sparkSession, f"{folder}/{flag_col}=true")


def checkpoint_reliably(frame: DataFrame) -> DataFrame:
    """Compute `frame` once as a reliable checkpoint, preserving row order."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()
