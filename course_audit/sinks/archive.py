"""Archive of report runs, partitioned by report, term and run timestamp."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from course_audit.functions.courses import ALL_TERMS
from course_audit.sinks.folders import list_partition_values
from course_audit.sinks.versions import (
    get_current_version_path,
    get_current_version_paths,
    write_version,
)

RUN_COLUMNS = ("report", "term", "run_at")
_RUN_TIMESTAMP_FORMAT = "%Y-%m-%d_%H%M%S"


def format_run_timestamp(run_at: datetime) -> str:
    """Format a run timestamp for use in paths."""
    return run_at.strftime(_RUN_TIMESTAMP_FORMAT)


@dataclass(frozen=True)
class Archive:
    """A report archive partitioned as `report=<name>/term=<term>/run_at=<time>/version=<n>`."""

    spark: SparkSession
    folder: str

    def store(
        self, df: DataFrame, report: str, term: str | None, run_at: datetime
    ) -> None:
        """Write one run. Writing the same run again replaces it without affecting other runs."""
        write_version(
            df,
            f"{self._runs_folder(report, term)}/run_at={format_run_timestamp(run_at)}",
        )

    def run_times(self, report: str, term: str | None) -> list[datetime]:
        """Return the timestamps of the archived runs in ascending order."""
        paths_by_timestamp = get_current_version_paths(
            self.spark, self._runs_folder(report, term), "run_at"
        )
        return [
            datetime.strptime(timestamp, _RUN_TIMESTAMP_FORMAT)
            for timestamp in paths_by_timestamp
        ]

    def run(self, report: str, term: str | None, run_at: datetime) -> DataFrame:
        """Read one run. A missing run raises `FileNotFoundError`; a run without findings is just empty."""
        path = get_current_version_path(
            self.spark,
            f"{self._runs_folder(report, term)}/run_at={format_run_timestamp(run_at)}",
        )
        if path is None:
            raise FileNotFoundError(
                f"{self.folder} holds no run of {report} at {format_run_timestamp(run_at)}"
            )
        return self.spark.read.parquet(path)

    def history(self, report: str) -> DataFrame:
        """Read all runs of a report, with `report`, `term` and `run_at` first. Filters on these prune partitions."""
        report_folder = f"{self.folder}/report={report}"
        run_paths = [
            path
            for term in list_partition_values(self.spark, report_folder, "term")
            for path in get_current_version_paths(
                self.spark, f"{report_folder}/term={term}", "run_at"
            ).values()
        ]
        if not run_paths:
            raise FileNotFoundError(f"{self.folder} holds no run of {report}")
        partition_fields = [StructField(name, StringType()) for name in RUN_COLUMNS]
        schema = StructType(
            partition_fields + self.spark.read.parquet(run_paths[-1]).schema.fields
        )
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.folder)
            .parquet(*run_paths)
            .select(*schema.names)
        )

    def _runs_folder(self, report: str, term: str | None) -> str:
        return f"{self.folder}/report={report}/term={term or ALL_TERMS}"
