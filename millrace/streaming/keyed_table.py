"""Upserts and deletes for table formats that have no MERGE.

Every load contains corrections going back months, so rewriting the affected partitions would
rewrite the whole table each time. Instead, each step appends retractions (sign -1) and insertions
(sign +1) to a changelog table, and a view under the table's name exposes the latest row per key.

The changelog is partitioned by month and sorted by day. A retraction is written under the row's
previous day, so each day's entries are self-contained and a step reads only the affected days.

Steps are numbered consecutively from 0. A step reads only earlier steps, and the view advances only
once the step is complete, so retrying a partially completed step is idempotent.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.combine import aggregate
from millrace.scratch import materialize, temporary_folder
from millrace.sources.glossary import table_comment
from millrace.sources.warehouse import Warehouse
from millrace.streaming.days import ALL_DAYS, Days, collect_distinct_days

SIGN = "_sign"

# Compaction interval: live rows are rewritten to the other of two changelogs to merge small files.
STEPS_PER_LOG = 256

_IS_LIVE = f"_rank = 1 AND {SIGN} = 1"


class OutOfStep(RuntimeError):
    """A table has missed steps or is maintained by another job, so continuing would corrupt it."""


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key. Readers see the ``shown`` columns of the ``visible`` rows.

    ``day`` is the date expression used to partition and sort rows. Set ``change_day`` if the key
    does not determine it; looking up a key's day then scans just those two changelog columns.
    """

    warehouse: Warehouse
    name: str
    keys: Sequence[str]
    shown: Sequence[str]
    visible: str = "true"
    day: str = "date(NULL)"
    change_day: bool = False

    def merge(
        self,
        step: int,
        incoming_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Upsert each incoming key with the result of ``merge_fn`` on its stored and incoming rows.

        A key for which ``merge_fn`` returns no row is deleted.
        """
        self._require_turn(step)
        if step == 0:
            self._start(merge_fn(incoming_df))
            return
        with temporary_folder(self.warehouse.spark) as temp_dir:
            incoming_df = materialize(incoming_df, temp_dir)
            keys_df = incoming_df.select(*self.keys).distinct()
            existing_df = materialize(self.rows(step - 1, keys_df), temp_dir)
            candidates_df = incoming_df.unionByName(
                existing_df.selectExpr(*incoming_df.columns)
            )
            self._extend(step, existing_df, merge_fn(candidates_df))

    def replace(self, step: int, df: DataFrame, among: DataFrame | None = None) -> None:
        """Replace the stored rows matching ``among`` (all rows by default) with ``df``."""
        self._require_turn(step)
        if step == 0:
            self._start(df)
        else:
            self._extend(step, self.rows(step - 1, among), df)

    def rows(
        self, step: int, among: DataFrame | None = None, days: Days = ALL_DAYS
    ) -> DataFrame:
        """Return rows as of ``step``, including hidden ones, filtered by ``days`` and ``among``.

        One row of ``among`` may match many rows. Spark splits skewed partitions only if the join
        reads both of its shuffles directly, so the caller must deduplicate ``among``.
        """
        entries_df = self._entries(step, days)
        if among is not None:
            entries_df = self._matching(entries_df, among)
            if self.change_day and self.day not in among.columns:
                affected_days = collect_distinct_days(entries_df, "_day")
            else:
                affected_days = collect_distinct_days(among, self.day)
            entries_df = entries_df.filter(affected_days.holds("_day", month="_month"))
        if step > 0:
            entries_df = entries_df.selectExpr("*", _rank("_day")).filter(_IS_LIVE)
        return _unpack_entries(entries_df).drop("_rank", SIGN)

    def changes(self, step: int) -> DataFrame:
        """Return the visible rows retracted or inserted by ``step``, with their sign."""
        entries_df = self._entries(step).filter(f"_step = {step}")
        if step > 0:
            # Deduplicate, since a retried step may have appended its entries twice.
            entries_df = entries_df.dropDuplicates(["_key", SIGN])
        return _unpack_entries(entries_df).filter(self.visible)

    def _require_turn(self, step: int) -> None:
        last_step = int(self.warehouse.properties(self.name).get("step", -1))
        if step not in (last_step, last_step + 1):
            raise OutOfStep(
                f"{self.name} has taken {last_step + 1} step(s) and cannot take step {step}. Keep a"
                " feed's tables with one job and the same followers, or start in a new database."
            )

    def _entries(self, step: int, days: Days = ALL_DAYS) -> DataFrame:
        log_df = self.warehouse[self._log(step)]
        return log_df.filter(f"_step <= {step}").filter(
            days.holds("_day", month="_month")
        )

    def _matching(self, entries_df: DataFrame, among: DataFrame) -> DataFrame:
        # Join on structs for null-safe equality.
        fields = ", ".join(
            f"_key.{name}" if name in self.keys else name for name in among.columns
        )
        lookup_df = among.selectExpr("struct(*) AS _wanted")
        return entries_df.join(
            lookup_df, F.expr(f"struct({fields}) = _wanted"), "left_semi"
        )

    def _start(self, df: DataFrame) -> None:
        self._begin_log(self._log(0), df, 0)
        self._publish(0)

    def _extend(self, step: int, old_df: DataFrame, new_df: DataFrame) -> None:
        log_table = self._log(step)
        if log_table != self._log(step - 1):
            self._begin_log(log_table, self.rows(step - 1), step - 1)
        signed_df = old_df.withColumn(SIGN, F.lit(-1)).unionByName(
            new_df.withColumn(SIGN, F.lit(1))
        )
        net_changes_df = aggregate(
            signed_df, new_df.columns, {SIGN: f"int(sum({SIGN}))"}
        )
        self.warehouse.append(
            log_table, self._filed(net_changes_df.filter(f"{SIGN} != 0"), step)
        )
        self._publish(step)

    def _begin_log(self, log_table: str, df: DataFrame, step: int) -> None:
        entries_df = self._filed(df.withColumn(SIGN, F.lit(1)), step)
        self.warehouse.replace(log_table, entries_df, partition_by="_month")

    def _filed(self, signed_df: DataFrame, step: int) -> DataFrame:
        entries_df = signed_df.selectExpr(
            f"struct({', '.join(self.keys)}) AS _key",
            *(name for name in signed_df.columns if name not in self.keys),
            f"{step}L AS _step",
            f"{self.day} AS _day",
            f"trunc({self.day}, 'month') AS _month",
        )
        # Unlike a repartition, a rebalance splits a month that is too large for one task.
        return entries_df.hint("rebalance", "_month").sortWithinPartitions(
            "_month", "_day"
        )

    def _publish(self, step: int) -> None:
        log_table = self._log(step)
        live_sql = f"SELECT _key.*, * FROM {self.warehouse.qualified(log_table)} WHERE _step <= {step}"
        if step > 0:
            # Partitioning the window by day lets Spark push a reader's date filter down to the scan.
            live_sql = f"SELECT * FROM (SELECT *, {_rank(self.day)} FROM ({live_sql})) WHERE {_IS_LIVE}"
        self.warehouse.replace_view(
            self.name,
            f"SELECT {', '.join(self.shown)} FROM ({live_sql}) WHERE {self.visible}",
            source=log_table,
            comment=table_comment(self.name),
            step=str(step),
        )

    def _log(self, step: int) -> str:
        return f"{self.name}_log_{step // STEPS_PER_LOG % 2}"


def _rank(day: str) -> str:
    return f"row_number() OVER (PARTITION BY {day}, _key ORDER BY _step DESC, {SIGN} DESC) AS _rank"


def _unpack_entries(entries_df: DataFrame) -> DataFrame:
    return entries_df.select("_key.*", "*").drop("_key", "_step", "_day", "_month")
