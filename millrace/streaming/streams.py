"""Incremental maintenance of a feed's tables with Structured Streaming."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql.streaming import StreamingQuery

from millrace.sources.feed_folder import FeedFolder
from millrace.sources.schemas import Feed
from millrace.sources.warehouse import Warehouse
from millrace.streaming.upkeep import Follower, apply_step


def start_stream(
    feed: Feed,
    folder: FeedFolder,
    warehouse: Warehouse,
    updaters: Sequence[Follower] = (),
    every: str | None = None,
    max_batch_bytes: int | None = None,
) -> StreamingQuery:
    """Stream a feed's files into its silver and downstream tables, one step per micro-batch.

    The stream stops once it has caught up, unless ``every`` sets a trigger interval such as
    '5 minutes'. The checkpoint is stored in the warehouse, so restarting with the same updaters
    resumes the stream and retries an incomplete batch with the same files and batch ID.

    Every step scans the stored keys, so a backlog is cheapest to process as a single batch.
    Set ``max_batch_bytes`` to split it and limit the work lost to an interruption.

    There is no watermark. Corrections may arrive months late and must still be applied, so earlier
    versions are tracked in the silver table rather than in Spark's state store.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        folder.stream(feed, max_batch_bytes)
        .writeStream.queryName(f"{warehouse.database}.{feed.name}")
        .option("checkpointLocation", warehouse.folder(f"_streams/{feed.name}"))
        .foreachBatch(partial(apply_step, feed, warehouse, updaters))
        .trigger(**trigger)
        .start()
    )
