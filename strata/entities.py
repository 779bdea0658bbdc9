"""The shop's three entities: their landed record schema and change-feed keys.

Operators never hard-code these; jobs pass an ``Entity`` so the same code
serves any entity with a record id, a change key and a sequence column.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Entity:
    name: str                       # 'orders', 'customers', 'products'
    landing_table: str              # table of landed JSON lines
    feed_table: str                 # append-only change feed
    key: str                        # change key of the feed
    record_schema: tuple[tuple[str, str], ...]   # landed record fields, SQL types, in order
    tracked: tuple[str, ...]        # columns whose change opens a new type 2 version

    @property
    def columns(self) -> list[str]:
        return [name for name, _ in self.record_schema]

    @property
    def stored(self) -> list[str]:
        """Columns kept by the SCD tables: every record field but the sequence."""
        return [c for c in self.columns if c != "timestamp"]


ORDERS = Entity(
    name="orders", landing_table="order_drops", feed_table="order_feed", key="order_id",
    record_schema=(("id", "BIGINT"), ("order_id", "STRING"), ("customer_id", "BIGINT"),
                   ("product_id", "BIGINT"), ("quantity", "INT"), ("price", "DOUBLE"),
                   ("order_status", "STRING"), ("timestamp", "TIMESTAMP")),
    tracked=("customer_id", "product_id", "quantity", "price", "order_status"),
)

CUSTOMERS = Entity(
    name="customers", landing_table="customer_drops", feed_table="customer_feed", key="customer_id",
    record_schema=(("id", "BIGINT"), ("customer_id", "BIGINT"), ("customer_name", "STRING"),
                   ("email", "STRING"), ("phone_number", "STRING"), ("address", "STRING"),
                   ("timestamp", "TIMESTAMP")),
    tracked=("customer_name", "email", "phone_number", "address"),
)

PRODUCTS = Entity(
    name="products", landing_table="product_drops", feed_table="product_feed", key="product_id",
    record_schema=(("id", "BIGINT"), ("product_id", "BIGINT"), ("product_name", "STRING"),
                   ("category", "STRING"), ("price", "DOUBLE"), ("brand", "STRING"),
                   ("timestamp", "TIMESTAMP")),
    tracked=("product_name", "category", "price", "brand"),
)

ENTITIES = (ORDERS, CUSTOMERS, PRODUCTS)
BY_NAME = {e.name: e for e in ENTITIES}

# The product schema declared for fixed-schema ingest: both ids are 32-bit.
PRODUCT_FIXED_SCHEMA = (("id", "INT"), ("product_id", "INT"), ("product_name", "STRING"),
                        ("category", "STRING"), ("price", "DOUBLE"), ("brand", "STRING"),
                        ("timestamp", "TIMESTAMP"))

ARRIVAL_ORDER = ("landed_at", "file_path", "line_no")
