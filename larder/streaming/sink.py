"""A `foreachBatch` sink that runs a warehouse job on each micro-batch."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from larder.storage.warehouse import Batch, Warehouse


def write_batches(
    stream: DataFrame,
    warehouse: Warehouse,
    job: str,
    process_batch: Callable[[Warehouse, DataFrame, Batch], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls `process_batch` for each micro-batch.

    `every` is the trigger interval, such as "5 minutes". If it is omitted, the query processes all
    available data and stops. The checkpoint is stored under the warehouse root. After a restart,
    Spark replays an unfinished batch with the same ID, so tables that already committed it skip it.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{warehouse.root}/checkpoints/{job}")
        .foreachBatch(
            lambda df, batch_id: process_batch(warehouse, df, Batch(job, batch_id))
        )
        .trigger(**trigger)
        .start()
    )
