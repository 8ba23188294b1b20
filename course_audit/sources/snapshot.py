"""Read snapshots: folders with one `<table>.parquet` file or directory per table."""

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from course_audit.sinks.folders import exists
from course_audit.sources.schemas import SCHEMAS, SourceError, conform_to_schema

_MISSING_TABLE_ERRORS = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


@dataclass(frozen=True)
class Snapshot:
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        try:
            return spark.read.parquet(self.path(table))
        except AnalysisException as error:
            if error.getCondition() in _MISSING_TABLE_ERRORS:
                raise SourceError(
                    f"table {table} is missing from {self.folder}"
                ) from error
            raise

    def fingerprint(self, spark: SparkSession, table: str) -> str:
        """Hash the paths, sizes and modification times of the table's files without opening them."""
        files_df = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(self.path(table))
        )
        return files_df.select(
            F.hex(F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
        ).first()[0]

    def read_stream(
        self, spark: SparkSession, table: str, files_per_batch: int
    ) -> DataFrame:
        """Read the table's existing and new files as a stream with its declared schema.

        If the table already has files, their schema is validated first, and new files must use the same types.
        If its folder is still empty, new files must use the declared types.
        """
        schema = SCHEMAS[table]
        try:
            existing_df = self.read(spark, table)
        except SourceError:
            if not exists(spark, self.path(table)):
                raise
        else:
            conform_to_schema(existing_df, table)
            schema = existing_df.select(*schema.names).schema
        # The default `maxFileAge` silently skips files more than a week older than the newest one.
        reader = spark.readStream.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
        )
        # The file stream source rejects a single-file path, but accepts a glob that matches it.
        return conform_to_schema(
            reader.schema(schema).parquet(self.path(f"{{{table}}}")), table
        )
