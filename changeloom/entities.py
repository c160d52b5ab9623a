"""Definitions of the five CDC source tables, which drive staging, state, history and encoding."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

TEXT = "string"
ID = "bigint"
COUNT = "int"
MONEY = "decimal(12,2)"
TIME = "timestamp"

TIMESTAMPS = {"created_at": TIME, "updated_at": TIME}

# CDC operation codes: snapshot read, create, update, delete.
OPERATIONS = ("r", "c", "u", "d")

# Allowed values for the enum columns in the source database.
ORDER_STATUSES = ("new", "paid", "processing", "shipped", "delivered", "cancelled")
PAYMENT_STATUSES = ("pending", "failed", "successful")
PAYMENT_METHODS = ("card", "cash", "bank_transfer")


@dataclass(frozen=True, eq=False)
class Entity:
    """Schema and naming metadata for a CDC source table.

    `columns` maps each column except `id` to its Spark type. A change to a `tracked` column creates
    a new version in the entity's SCD Type 2 history.
    """

    table: str
    singular: str
    columns: Mapping[str, str]
    tracked: tuple[str, ...] = ()

    def without(self, kind: str) -> Entity:
        """Return a copy without the columns of type `kind`, so callers can skip parsing them."""
        remaining_columns = {
            name: data_type
            for name, data_type in self.columns.items()
            if data_type != kind
        }
        return replace(self, columns=remaining_columns)

    @property
    def key(self) -> str:
        """The warehouse name of the source `id` column."""
        return f"{self.singular}_id"

    @property
    def surrogate_key(self) -> str:
        return f"{self.singular}_sk"

    @property
    def money_column(self) -> str | None:
        return next(
            (name for name, data_type in self.columns.items() if data_type == MONEY),
            None,
        )

    @property
    def is_timestamped(self) -> bool:
        return TIMESTAMPS.keys() <= self.columns.keys()

    @property
    def source(self) -> str:
        """The name of the table exported from the source database."""
        return f"src_{self.table}"

    @property
    def staged(self) -> str:
        return f"staged_{self.table}"

    @property
    def events(self) -> str:
        return f"{self.singular}_events"

    @property
    def current(self) -> str:
        return f"current_{self.table}"

    @property
    def dimension(self) -> str:
        return f"dim_{self.table}"

    @property
    def fact(self) -> str:
        return f"fct_{self.table}"


CUSTOMERS = Entity(
    "customers",
    "customer",
    {"email": TEXT, "first_name": TEXT, "last_name": TEXT, **TIMESTAMPS},
    tracked=("email", "first_name", "last_name"),
)
PRODUCTS = Entity(
    "products",
    "product",
    {"name": TEXT, "category": TEXT, "price": MONEY, **TIMESTAMPS},
    tracked=("name", "category", "price"),
)
ORDERS = Entity(
    "orders",
    "order",
    {"customer_id": ID, "status": TEXT, "total_amount": MONEY, **TIMESTAMPS},
    tracked=("status",),
)
ORDER_ITEMS = Entity(
    "order_items",
    "order_item",
    {"order_id": ID, "product_id": ID, "quantity": COUNT, "unit_price": MONEY},
)
PAYMENTS = Entity(
    "payments",
    "payment",
    {
        "order_id": ID,
        "payment_method": TEXT,
        "status": TEXT,
        "amount": MONEY,
        **TIMESTAMPS,
    },
)

ENTITIES = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS, PAYMENTS)
DIMENSION_ENTITIES = (CUSTOMERS, PRODUCTS)
FACT_ENTITIES = (ORDERS, ORDER_ITEMS, PAYMENTS)

# Foreign keys as (child, parent). The child's column has the same name as the parent's key.
LINKS = (
    (ORDERS, CUSTOMERS),
    (ORDER_ITEMS, ORDERS),
    (ORDER_ITEMS, PRODUCTS),
    (PAYMENTS, ORDERS),
)
