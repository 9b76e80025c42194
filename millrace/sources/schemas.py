"""Schema definitions for the six raw feeds and the six master tables."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame

INGESTED_AT = "_ingested_at"
BATCH_ID = "_source_batch_id"
LINEAGE = {INGESTED_AT: "timestamp", BATCH_ID: "string"}


class Tables(Protocol):
    """Table lookup by name, as provided by a ``Warehouse``, a ``FeedFolder`` or a plain dict."""

    def __getitem__(self, name: str) -> DataFrame: ...


@dataclass(frozen=True, eq=False)
class Feed:
    """A feed of business records. The first column is the key, on which later loads upsert."""

    name: str
    business_columns: Mapping[str, str]

    @property
    def key(self) -> str:
        return next(iter(self.business_columns))

    @property
    def columns(self) -> dict[str, str]:
        return {**self.business_columns, **LINEAGE}

    @property
    def bronze(self) -> str:
        """Name of the raw table, which holds every ingested row."""
        return f"bronze_{self.name}"

    @property
    def silver(self) -> str:
        """Name of the cleaned table, deduplicated to one row per key."""
        return f"silver_{self.name}"


@dataclass(frozen=True)
class Master:
    """A master data (dimension) table. All columns are strings, and the key is unique."""

    name: str
    attributes: tuple[str, ...]

    @property
    def key(self) -> str:
        return f"{self.name}_id"

    @property
    def columns(self) -> dict[str, str]:
        return dict.fromkeys((self.key, *self.attributes), "string")

    @property
    def extract(self) -> str:
        """Name of the extract delivered by the source system."""
        return f"dim_{self.name}"

    @property
    def table(self) -> str:
        """Name of the warehouse table."""
        return f"silver_dim_{self.name}"


MACHINE_EVENTS = Feed(
    "machine_events",
    {
        "event_id": "string",
        "plant_id": "string",
        "work_center_id": "string",
        "product_id": "string",
        "date": "date",
        "event_ts": "timestamp",
        "state": "string",
        "duration_min": "bigint",
        "throughput_qty": "bigint",
    },
)
PRODUCTION_ORDERS = Feed(
    "production_orders",
    {
        "order_id": "string",
        "plant_id": "string",
        "product_id": "string",
        "customer_id": "string",
        "date": "date",
        "order_qty": "bigint",
        "planned_qty": "bigint",
        "status": "string",
    },
)
SHIPMENTS = Feed(
    "shipments",
    {
        "shipment_id": "string",
        "plant_id": "string",
        "customer_id": "string",
        "carrier_id": "string",
        "supplier_id": "string",
        "product_id": "string",
        "date": "date",
        "promised_date": "date",
        "delivered_date": "date",
        "qty": "bigint",
        "transit_days": "bigint",
        "on_time": "bigint",
    },
)
MATERIAL_AVAILABILITY = Feed(
    "material_availability",
    {
        "record_id": "string",
        "plant_id": "string",
        "supplier_id": "string",
        "product_id": "string",
        "date": "date",
        "asn_qty": "bigint",
        "received_qty": "bigint",
        "lead_time_days": "bigint",
        "available": "bigint",
    },
)
PLANNER_FORECASTS = Feed(
    "planner_forecasts",
    {
        "forecast_id": "string",
        "plant_id": "string",
        "product_id": "string",
        "customer_id": "string",
        "date": "date",
        "demand_qty": "bigint",
        "capacity_hrs": "double",
        "planned_hrs": "double",
    },
)
PLANT_PNL = Feed(
    "plant_pnl",
    {
        "record_id": "string",
        "plant_id": "string",
        "product_id": "string",
        "customer_id": "string",
        "date": "date",
        "revenue": "double",
        "cost": "double",
        "margin_pct": "double",
    },
)
FEEDS = (
    MACHINE_EVENTS,
    PRODUCTION_ORDERS,
    SHIPMENTS,
    MATERIAL_AVAILABILITY,
    PLANNER_FORECASTS,
    PLANT_PNL,
)

PLANT = Master("plant", ("plant_name", "region", "country"))
PRODUCT = Master("product", ("product_name", "product_family", "program_type"))
CUSTOMER = Master("customer", ("customer_name", "program_name"))
SUPPLIER = Master("supplier", ("supplier_name", "region"))
WORK_CENTER = Master("work_center", ("plant_id", "line_name", "asset_type"))
CARRIER = Master("carrier", ("carrier_name",))
MASTERS = (PLANT, PRODUCT, CUSTOMER, SUPPLIER, WORK_CENTER, CARRIER)
