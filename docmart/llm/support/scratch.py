"""Intermediate tables for jobs in which each step produces about as much data as the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docmart.session import new_work_dir, session_settings

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# A single row can be several megabytes, so check the row group size starting from the first row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


class ScratchStorage:
    """Materializes DataFrames under the shared work directory, where they survive executor loss.

    A step's shuffle files are deleted as soon as its table is written, so peak disk usage depends on the
    largest step rather than the sum of all steps.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: dict[DataFrame, str] = {}

    def write(self, df: DataFrame) -> DataFrame:
        path = new_work_dir(self._spark)
        with session_settings(self._spark, _SHUFFLE_CLEANUP_CONF):
            df.write.options(**_PARQUET_OPTIONS).parquet(path)
        materialized_df = self._spark.read.schema(df.schema).parquet(path)
        self._folders[materialized_df] = path
        return materialized_df

    def release(self, df: DataFrame) -> None:
        """Delete the files backing a DataFrame returned by ``write``. It must not be read again."""
        path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(
            self._folders.pop(df)
        )
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)
