"""Helpers for adding result columns to a documents DataFrame, regardless of its existing column names."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from docmart.operators.joins import estimate_size_bytes
from docmart.session import written

# Minimum partition size when repartitioning a single file, and the size above which a file has multiple row groups.
_PART_BYTES, _ROW_GROUP_BYTES = 1 << 20, 128 << 20


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition ``df`` across the available cores if it is read from a single small file.

    Spark cannot split a row group, so one task would otherwise process the entire file.
    """
    size_bytes = estimate_size_bytes(df)
    num_partitions = min(
        size_bytes // _PART_BYTES, df.sparkSession.sparkContext.defaultParallelism
    )
    should_repartition = (
        num_partitions > 1
        and size_bytes <= _ROW_GROUP_BYTES
        and len(df.inputFiles()) == 1
    )
    return df.repartition(num_partitions) if should_repartition else df


def sanitize_text(name: str) -> Column:
    """Return the named column as a valid UTF-8 string, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))


def unique_column_name(documents: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with an existing column."""
    existing_names = {column.lower() for column in documents.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(documents: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` as a top-level column, replacing any existing column of the same name."""
    temp_name = unique_column_name(documents, "result")
    with_struct_df = documents.withColumn(temp_name, struct_col)
    fields = {
        field: F.col(temp_name)[field]
        for field in with_struct_df.schema[temp_name].dataType.names
    }
    return with_struct_df.withColumns(fields).drop(temp_name)


class Corpus:
    """Documents with a unique ``row`` join key, so that intermediate results can be shuffled without the texts.

    Unique integer ids are used as the key directly. Otherwise a surrogate key is assigned in id order and
    materialised, so that it stays stable across task retries.
    """

    def __init__(self, documents: DataFrame, doc_id: str, text: str):
        self._row = unique_column_name(documents, "row")
        self.text = sanitize_text(text)
        if _has_unique_integer_ids(documents, doc_id):
            self.documents = documents.withColumn(self._row, F.col(doc_id).cast("long"))
        else:
            # Use the partition id as the last sort key so that duplicate rows can spread over several tasks.
            with_partition_id_df = documents.withColumn(
                self._row, F.spark_partition_id()
            )
            sorted_df = with_partition_id_df.orderBy(
                F.asc_nulls_last(doc_id), F.xxhash64(self.text), self._row
            )
            self.documents = written(
                sorted_df.withColumn(self._row, F.monotonically_increasing_id())
            )

    @property
    def texts(self) -> DataFrame:
        """The ``row`` key and sanitised ``text`` of each document."""
        return self.documents.select(
            F.col(self._row).alias("row"), self.text.alias("text")
        )

    def with_results(
        self,
        results_df: DataFrame,
        build_output: Callable[[Column, Column], Column],
        input_col: Column | None = None,
    ) -> DataFrame:
        """Left-join ``results_df`` to the documents and add the fields of the struct returned by ``build_output``.

        ``results_df`` must have at most one record per ``row``. ``build_output`` receives ``input_col`` and the
        joined record as a struct, which is null for unmatched documents. ``input_col`` is computed before the join
        and defaults to the text.
        """
        results_name = unique_column_name(self.documents, "facts")
        input_name = unique_column_name(self.documents, "carried")
        documents = (
            self.documents
            if input_col is None
            else self.documents.withColumn(input_name, input_col)
        )
        keyed_results_df = results_df.select(
            F.col("row").alias(self._row),
            F.struct(*results_df.drop("row").columns).alias(results_name),
        )
        output_col = build_output(
            self.text if input_col is None else F.col(input_name), F.col(results_name)
        )
        # Never broadcast the results: they grow with the corpus and compress so well that file sizes understate
        # them. A shuffle hash join also avoids sorting the texts.
        joined_df = documents.join(
            keyed_results_df.hint("shuffle_hash"), self._row, "left"
        )
        return with_struct_fields(joined_df, output_col).drop(
            self._row, results_name, input_name
        )


def _has_unique_integer_ids(documents: DataFrame, doc_id: str) -> bool:
    if not isinstance(documents.schema[doc_id].dataType, IntegralType):
        return False
    num_rows, num_distinct_ids = documents.agg(
        F.count("*"), F.count_distinct(doc_id)
    ).first()
    return num_rows == num_distinct_ids
