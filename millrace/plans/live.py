"""Silver and gold tables computed lazily from raw feeds, for use without a populated warehouse."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.plans import silver
from millrace.plans.gold import DAILY_KPIS
from millrace.scratch import materialize, temporary_folder
from millrace.session import configured, map_concurrently
from millrace.sources.calendar import CALENDAR_TABLE, build_calendar
from millrace.sources.feed_folder import FeedFolder
from millrace.sources.schemas import FEEDS, INGESTED_AT, Feed

_BRONZE_TABLES = {feed.bronze for feed in FEEDS}
_FEEDS_BY_SILVER_TABLE = {feed.silver: feed for feed in FEEDS}
_KPIS_BY_NAME = {kpi.name: kpi for kpi in DAILY_KPIS}


class LiveTables:
    """A warehouse substitute that computes each table from the feed directory on read.

    Each read shuffles the entire feed: a correction can move a record out of any period, so date
    filters cannot be pushed below deduplication. Frequently run reports should read from a
    warehouse instead. Each feed's files are listed and validated once.

    With ``loaded_before``, tables reflect only data ingested before that timestamp.
    With ``ids_only``, silver tables read and return only their ID and date columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        feed_dir: str,
        loaded_before: datetime | None = None,
        ids_only: bool = False,
    ) -> None:
        self._folder = FeedFolder(spark, feed_dir)
        self._open = cache(self._folder.__getitem__)
        self._loaded_before = loaded_before
        self._ids_only = ids_only
        self._added: dict[str, DataFrame] = {}

    def __setitem__(self, name: str, df: DataFrame) -> None:
        """Register a table that is not derived from the feeds alone, such as model predictions."""
        self._added[name] = df

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._added:
            return self._added[name]
        if kpi := _KPIS_BY_NAME.get(name):
            return kpi.build(self[kpi.feed.silver], self)
        if feed := _FEEDS_BY_SILVER_TABLE.get(name):
            return self._clean(feed)
        if name == CALENDAR_TABLE:
            return build_calendar(self._folder.spark)
        if name in _BRONZE_TABLES and self._loaded_before:
            return self._open(name).filter(F.col(INGESTED_AT) < self._loaded_before)
        return self._open(name)

    def _clean(self, feed: Feed) -> DataFrame:
        """Build a feed's silver table with explicit column pruning.

        Every column is a deduplication tiebreaker, so Spark cannot prune any automatically.
        Trailing columns are safe to drop because they cannot affect the selected row's earlier
        columns. The batch ID is always dropped, since no report needs it.
        """
        columns = list(feed.business_columns)
        if self._ids_only:
            columns = columns[: columns.index("date") + 1]
        return silver.build_silver(
            feed, self[feed.bronze].selectExpr(*columns, INGESTED_AT)
        )


@contextmanager
def live_tables_before(
    spark: SparkSession,
    feed_dir: str,
    feeds: Iterable[Feed],
    cutoffs: Sequence[datetime | None],
) -> Iterator[list[LiveTables]]:
    """Yield a ``LiveTables`` snapshot for each cutoff, valid only inside the ``with`` block.

    Each feed in ``feeds`` is read and shuffled once, regardless of the number of cutoffs.
    """
    feed_folder = FeedFolder(spark, feed_dir)
    snapshots = [LiveTables(spark, feed_dir, cutoff) for cutoff in cutoffs]
    with temporary_folder(spark) as scratch_folder:
        materialize_fn = partial(materialize, within=scratch_folder)

        def register_silver_snapshots(feed: Feed) -> None:
            bronze_df = feed_folder[feed.bronze].selectExpr(
                *feed.business_columns, INGESTED_AT
            )
            for tables, df in zip(
                snapshots,
                silver.build_silver_snapshots(feed, bronze_df, cutoffs, materialize_fn),
            ):
                tables[feed.silver] = df

        # Use zstd: the data is mostly random keys, which Snappy cannot compress.
        with configured(spark, {"spark.sql.parquet.compression.codec": "zstd"}):
            map_concurrently(spark, register_silver_snapshots, feeds)
        yield snapshots
