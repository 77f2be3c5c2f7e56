"""Read incoming files as a stream and apply each micro-batch to the warehouse exactly once."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from docmart.session import new_work_dir, run_concurrently
from docmart.sources.files import HadoopFileSystems
from docmart.sources.warehouse import Transaction, Warehouse

# Process all available data, then stop. Pass {"processingTime": "5 minutes"} instead to keep running.
AVAILABLE_NOW_TRIGGER = {"availableNow": True}


def read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read the files arriving in ``folder`` as a stream.

    Each batch includes all new files, unless limited by an option such as ``maxBytesPerTrigger``.
    """
    return (
        spark.readStream.format(file_format)
        .schema(schema)
        .options(timeZone="UTC", **options)
        .load(folder)
    )


def start(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    process_batch: Callable[[Transaction, DataFrame], object],
    trigger: Mapping = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Call ``process_batch`` on each batch in a transaction. Reusing a ``name`` resumes from its checkpoint.

    The batch ID is committed with the tables, which makes writes idempotent: if Spark replays a batch
    because it stopped before checkpointing it, the batch is not applied again.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        with warehouse.transaction() as transaction:
            last_batch_id = transaction.progress.get(name, -1)
            if batch_id == last_batch_id + 1:
                process_batch(transaction, batch)
                transaction.progress[name] = batch_id
            elif batch_id == last_batch_id:
                # Stateful operators save their state only when the batch is computed.
                batch.write.format("noop").mode("append").save()
            else:
                raise RuntimeError(
                    f"The checkpoint of {name} is at batch {batch_id}, but its tables are at {last_batch_id}."
                )

    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(commit_batch)
        .trigger(**trigger)
    )
    return writer.option(
        "checkpointLocation", f"{warehouse.root}/_streams/{name}"
    ).start()


def backfill(
    datasets: Sequence[DataFrame],
    start_job: Callable[..., StreamingQuery],
    num_deliveries: int = 3,
) -> None:
    """Replay ``datasets`` through a streaming job, calling ``start_job`` with one stream per dataset.

    Each row is delivered once and unchanged, in a delivery chosen by hashing its first column, so rows
    arrive in no particular order. The job stops after each delivery and restarts for the next.
    """
    spark = datasets[0].sparkSession
    fs = HadoopFileSystems(spark)
    sources = [(df, new_work_dir(spark)) for df in datasets]

    def stage_deliveries(df: DataFrame, folder: str) -> None:
        bucketed_df = df.withColumn(
            "delivery", F.pmod(F.xxhash64(df[0]), F.lit(num_deliveries))
        )
        bucketed_df.write.partitionBy("delivery").parquet(f"{folder}/waiting")

    run_concurrently(spark, [partial(stage_deliveries, *source) for source in sources])
    for delivery in range(num_deliveries):
        for df, folder in sources:
            staging_path = f"{folder}/waiting/delivery={delivery}"
            landing_path = f"{folder}/landed/{delivery}"
            if fs.exists(staging_path):
                fs.move(staging_path, landing_path)
            else:
                df.limit(0).write.parquet(landing_path)
        streams = [
            read_file_stream(spark, f"{folder}/landed/*", df.schema)
            for df, folder in sources
        ]
        start_job(*streams).awaitTermination()
