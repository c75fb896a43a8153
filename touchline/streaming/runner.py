"""Run a streaming query as a scheduled job: process all available data, then stop."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from touchline.sources.scratch import scratch_scope


def process_available_batches(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame], None],
    checkpoint_path: str,
) -> None:
    """Call ``batch_handler`` on each available non-empty micro-batch, blocking until all are done.

    Progress is tracked in ``checkpoint_path``. An interrupted batch is replayed on restart, so
    ``batch_handler`` must be idempotent. Each batch's scratch tables are released as soon as it
    finishes.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        if not batch_df.isEmpty():
            with scratch_scope():
                batch_handler(batch_df)

    query = (
        stream_df.writeStream.option("checkpointLocation", checkpoint_path)
        .foreachBatch(process_batch)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
