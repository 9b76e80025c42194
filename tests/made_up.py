"""Builders for small feed and master test tables. All IDs, names and values are synthetic."""

import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from millrace.sources.schemas import BATCH_ID, FEEDS, INGESTED_AT, MASTERS, Feed, Master

DAY = date(2025, 11, 18)

_ARROW_TYPES = {
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "bigint": pa.int64(),
    "double": pa.float64(),
}


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def load(load_number: int) -> dict:
    """Return the lineage columns for a daily load. Load 5 is the first after the baseline cutoff."""
    ingested_at = utc(2025, 8, 27) + timedelta(days=load_number)
    return {INGESTED_AT: ingested_at, BATCH_ID: f"batch_{ingested_at:%Y%m%d_%H%M%S}"}


def table(table_spec: Feed | Master, records: list[dict]) -> pa.Table:
    """Build an Arrow table with the declared schema, filling missing columns with nulls."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in table_spec.columns.items()}
    )
    assert all(record.keys() <= table_spec.columns.keys() for record in records)
    return pa.Table.from_pylist(records, schema)


def make_feed_table(feed: Feed, *records: dict) -> pa.Table:
    """Build a feed table whose records default to a unique key, plant P1, DAY and load 0."""
    defaults = {"plant_id": "P1", "date": DAY, **load(0)}
    return table(
        feed,
        [
            {feed.key: f"k{n}", **defaults, **overrides}
            for n, overrides in enumerate(records)
        ],
    )


def write_feed_folder(folder: Path, tables: dict[Feed | Master, pa.Table]) -> str:
    """Write a complete feed folder, using empty tables for any not provided."""
    folder.mkdir(exist_ok=True)
    for feed in FEEDS:
        append_feed_file(folder, feed, tables.get(feed, table(feed, [])))
    for master in MASTERS:
        pq.write_table(
            tables.get(master, table(master, [])), folder / f"{master.extract}.parquet"
        )
    return str(folder)


def append_feed_file(folder: Path | str, feed: Feed, rows: pa.Table) -> None:
    """Add a Parquet file to a feed atomically, since a stream may be reading the directory."""
    table_dir = Path(folder, f"{feed.bronze}.parquet")
    table_dir.mkdir(exist_ok=True)
    filename = f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(rows, table_dir / "_unfinished")
    (table_dir / "_unfinished").rename(table_dir / filename)


def make_dirty_tables(
    rows_per_feed: int = 900, seed: int = 7
) -> dict[Feed | Master, pa.Table]:
    """Generate dirty tables with a hot key, ties within a load, nulls, overflows and boundary dates."""
    rng = random.Random(seed)

    def make_master_keys(master: Master) -> list[str]:
        return [f"{master.name[:2].upper()}{number}" for number in (1, 2, 10)]

    period_starts = [
        date(2024, 10, 1),
        date(2025, 5, 24),
        date(2025, 8, 22),
        date(2025, 10, 1),
        date(2025, 10, 21),
        date(2025, 11, 1),
        date(2025, 11, 13),
        date(2027, 1, 1),
    ]
    texts = [
        None,
        "",
        'O\'Neil, "Nord"\nwerk',
        "Été \U0001f697",
        "Same",
        "Same",
        "same ",
    ]
    choices = {
        "string": texts,
        "date": [
            None,
            DAY,
            DAY,
            *period_starts,
            *(day - timedelta(1) for day in period_starts),
        ],
        "timestamp": [
            None,
            utc(1969, 12, 31, 23, 30),
            utc(2025, 6, 1, 5),
            utc(2025, 6, 1, 5, 59),
        ],
        "bigint": [None, -5, 0, 1, 14, 30, 90, 2**31 - 1, 2**31, 9_999_999_999],
        "double": [None, -100.25, -1.0, 0.0, 8.0, 9.0, 12.5, 100.0, 1234.75],
        "state": [
            None,
            "down",
            "down",
            "running",
            "running",
            "DOWN",
            "down ",
            "fault " * 900,
        ],
        "status": [None, "open", "OPEN", "closed", "NaN"],
        "on_time": [None, 0, 1, 1, 1],
        "available": [None, 0, 1, 1],
        "product_family": [None, "Unknown", "Safety"],
        "program_type": ["EV", "ADAS", "ev"],
        "program_name": ["PHEV one", "ev two", None],
    }
    for master in MASTERS:
        valid_keys = make_master_keys(master)
        unmatched_keys = [
            None,
            "",
            "None",
            f"{valid_keys[0]} ",
            valid_keys[0].lower(),
            "Ａ",
            "\U0001f697",
        ]
        choices[master.key] = valid_keys * 6 + unmatched_keys

    def make_master_record(master: Master, index: int) -> dict:
        pools = {name: choices.get(name, texts[index:]) for name in master.attributes}
        attributes = {name: pool[index] for name, pool in pools.items()}
        return {master.key: make_master_keys(master)[index], **attributes}

    def make_feed_record(feed: Feed) -> dict:
        values = {
            name: rng.choice(choices.get(name, choices[dtype]))
            for name, dtype in feed.business_columns.items()
        }
        key = rng.choice(["hot", f"k{rng.randrange(300)}", f"k{rng.randrange(300)}"])
        nullable = feed.key in ("order_id", "shipment_id")
        values[feed.key] = None if nullable and rng.random() < 0.02 else key
        return {**values, **load(rng.randrange(2, 8))}

    tables = {
        master: table(master, [make_master_record(master, n) for n in range(3)])
        for master in MASTERS
    }
    for feed in FEEDS:
        records = [make_feed_record(feed) for _ in range(rows_per_feed)]
        tables[feed] = table(feed, records + records[:20])
    return tables
