"""Incremental loading of a feed's tables for a periodic batch job.

A ledger table tracks load parts: the rows of one load within one file. A step first claims its
parts in the ledger and is marked as applied once all tables are written. An interrupted run is thus
retried with exactly the same rows, and the next run picks up the rest of a partly delivered load.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.combine import aggregate
from millrace.session import create_literal_df
from millrace.sources.schemas import BATCH_ID, INGESTED_AT, Feed, Tables
from millrace.sources.warehouse import Warehouse
from millrace.streaming.upkeep import Follower, apply_step

_LOAD_PART_KEYS = [BATCH_ID, INGESTED_AT, "file"]
_LEDGER_SCHEMA = f"""step bigint, entry string, {BATCH_ID} string, {INGESTED_AT} timestamp,
                     file string, row_count bigint"""


def ledger_table_name(feed: Feed) -> str:
    """Return the name of the table that records which of a feed's loads each step processed."""
    return f"loads_{feed.name}"


def apply_new_loads(
    feed: Feed,
    source: Tables,
    warehouse: Warehouse,
    updaters: Sequence[Follower] = (),
    loaded_before: datetime | None = None,
) -> int:
    """Apply the rows not yet recorded in the ledger and return the last step number.

    Loads that arrive out of order are applied too. If there are no new rows, nothing changes.
    ``loaded_before`` limits only new claims; an interrupted step is always completed in full.
    """
    bronze_df = source[feed.bronze].selectExpr(
        *feed.columns, "_metadata.file_path AS file"
    )
    ledger = _Ledger(warehouse, ledger_table_name(feed))

    def run_step(step: int, min_ingested_at: datetime | None) -> None:
        # The lower bound lets the scan skip older files; the semi join selects the exact rows.
        recent_df = bronze_df.filter(F.col(INGESTED_AT) >= min_ingested_at)
        batch_df = recent_df.join(
            ledger.claimed(step), _LOAD_PART_KEYS, "left_semi"
        ).selectExpr(*feed.columns)
        apply_step(feed, warehouse, updaters, batch_df, step)
        ledger.mark_applied(step)

    step, is_incomplete = ledger.last_step()
    if is_incomplete:
        run_step(step, ledger.earliest_load(step))
    eligible_df = (
        bronze_df.filter(F.col(INGESTED_AT) < loaded_before)
        if loaded_before
        else bronze_df
    )
    ledger.claim_new(step + 1, eligible_df)
    min_ingested_at = ledger.earliest_load(step + 1)
    if min_ingested_at is None and step >= 0:
        return step
    run_step(step + 1, min_ingested_at)
    return step + 1


class _Ledger:
    def __init__(self, warehouse: Warehouse, name: str) -> None:
        self._warehouse = warehouse
        self._name = name

    def last_step(self) -> tuple[int, bool]:
        """Return the latest step number (-1 if there is none) and whether it is incomplete."""
        if self._name not in self._warehouse:
            return -1, False
        max_step_exprs = (
            "coalesce(max(step), -1)",
            "coalesce(max(if(entry = 'applied', step, NULL)), -1)",
        )
        last_started, last_applied = (
            self._warehouse[self._name].selectExpr(*max_step_exprs).first()
        )
        return last_started, last_started > last_applied

    def claim_new(self, step: int, bronze_df: DataFrame) -> None:
        """Claim new load parts, and those that have grown because their file was rewritten."""
        parts_df = aggregate(bronze_df, _LOAD_PART_KEYS, {"row_count": "count(1)"})
        if self._name in self._warehouse:
            parts_df = parts_df.join(
                self._warehouse[self._name], parts_df.columns, "left_anti"
            )
        claims_df = parts_df.selectExpr(f"{step}L AS step", "'claimed' AS entry", "*")
        self._warehouse.append(self._name, claims_df)

    def claimed(self, step: int) -> DataFrame:
        ledger_df = self._warehouse[self._name]
        return ledger_df.filter(f"step = {step} AND entry = 'claimed'").select(
            *_LOAD_PART_KEYS
        )

    def earliest_load(self, step: int) -> datetime | None:
        return (
            self.claimed(step).selectExpr(f"min({INGESTED_AT})").toArrow()[0][0].as_py()
        )

    def mark_applied(self, step: int) -> None:
        applied_row = (step, "applied", None, None, None, None)
        spark = self._warehouse.spark
        self._warehouse.append(
            self._name, create_literal_df(spark, [applied_row], _LEDGER_SCHEMA)
        )
