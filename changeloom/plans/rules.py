"""Data quality rules: the 118 warehouse tests and the source table constraints."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from changeloom.entities import (
    CUSTOMERS,
    DIMENSION_ENTITIES,
    ENTITIES,
    FACT_ENTITIES,
    LINKS,
    OPERATIONS,
    ORDER_ITEMS,
    ORDER_STATUSES,
    ORDERS,
    PAYMENT_METHODS,
    PAYMENT_STATUSES,
    PAYMENTS,
    PRODUCTS,
)
from changeloom.plans.models import CALENDAR
from changeloom.schemas import IDENTITY, POSITION_COLUMNS


class DataTest(NamedTuple):
    """A data quality test declared on a warehouse relation."""

    relation: str
    rule: str
    column: str


class UniqueRule(NamedTuple):
    """Requires `columns` to be unique across rows matching the SQL predicate `among`."""

    relation: str
    columns: Sequence[str]
    among: str = "true"

    @property
    def column(self) -> str:
        return ",".join(self.columns)


class AcceptedValuesRule(NamedTuple):
    """Requires `column` to be null or one of `values`."""

    relation: str
    column: str
    values: Sequence[str | int]


class RelationshipRule(NamedTuple):
    """A foreign key from `column` to `field` in `parent`. `child_id` identifies failing rows."""

    relation: str
    column: str
    parent: str
    field: str
    child_id: str


NOT_NULL = {
    **{entity.staged: (entity.key, "is_tombstone", *IDENTITY) for entity in ENTITIES},
    **{entity.events: (entity.key, "op", *POSITION_COLUMNS) for entity in ENTITIES},
    **{entity.current: (entity.key,) for entity in ENTITIES},
    **{
        entity.dimension: (entity.surrogate_key, entity.key, "valid_from", "is_current")
        for entity in DIMENSION_ENTITIES
    },
    CALENDAR: ("date_sk", "date", "year", "month", "day_of_week", "is_weekend"),
    ORDERS.fact: ("order_id", "customer_id", "customer_sk", "order_date_sk"),
    ORDER_ITEMS.fact: ("order_item_id", "customer_sk", "product_sk", "order_date_sk"),
    PAYMENTS.fact: ("payment_id", "customer_id", "customer_sk", "payment_date_sk"),
}
UNIQUE = (
    *(UniqueRule(entity.current, [entity.key]) for entity in ENTITIES),
    *(
        UniqueRule(entity.dimension, [entity.surrogate_key])
        for entity in DIMENSION_ENTITIES
    ),
    UniqueRule(CALENDAR, ["date_sk"]),
    UniqueRule(CALENDAR, ["date"]),
    *(UniqueRule(entity.fact, [entity.key]) for entity in FACT_ENTITIES),
)
ACCEPTED_VALUES = (
    *(AcceptedValuesRule(entity.staged, "op", OPERATIONS) for entity in ENTITIES),
    *(AcceptedValuesRule(entity.events, "op", OPERATIONS) for entity in ENTITIES),
    AcceptedValuesRule(CALENDAR, "month", range(1, 13)),
    AcceptedValuesRule(CALENDAR, "day_of_week", range(1, 8)),
)
RELATIONSHIPS = (
    RelationshipRule(
        ORDERS.fact, "customer_sk", CUSTOMERS.dimension, "customer_sk", ORDERS.key
    ),
    RelationshipRule(ORDERS.fact, "order_date_sk", CALENDAR, "date_sk", ORDERS.key),
)
# These rules apply to both SCD Type 2 dimensions.
VERSION_RULES = (
    "unique_start",
    "one_current",
    "current_flag",
    "interval_order",
    "contiguous",
)

_DECLARED_TESTS = (
    *(
        (name, "not_null", column)
        for name, columns in NOT_NULL.items()
        for column in columns
    ),
    *((test.relation, "unique", test.column) for test in UNIQUE),
    *((test.relation, "accepted_values", test.column) for test in ACCEPTED_VALUES),
    *((test.relation, "relationship", test.column) for test in RELATIONSHIPS),
    *(
        (dim.dimension, rule, dim.key)
        for dim in DIMENSION_ENTITIES
        for rule in VERSION_RULES
    ),
    (CALENDAR, "no_gaps", "date"),
)
WAREHOUSE_TESTS = tuple(map(DataTest._make, _DECLARED_TESTS))

# Source database constraints that exports and the live state should also satisfy.
NATURAL_KEYS = {CUSTOMERS: ("email",), ORDER_ITEMS: ("order_id", "product_id")}
BUSINESS_KEYS = tuple(
    UniqueRule(entity.current, columns, "NOT is_deleted")
    for entity, columns in NATURAL_KEYS.items()
)
SOURCE_ACCEPTED_VALUES = (
    AcceptedValuesRule(ORDERS.source, "status", ORDER_STATUSES),
    AcceptedValuesRule(PAYMENTS.source, "status", PAYMENT_STATUSES),
    AcceptedValuesRule(PAYMENTS.source, "payment_method", PAYMENT_METHODS),
)
SOURCE_RELATIONSHIPS = tuple(
    RelationshipRule(child.source, parent.key, parent.source, "id", "id")
    for child, parent in LINKS
)
SOURCE_RANGES = {
    PRODUCTS.source: {"price": "price >= 0"},
    ORDERS.source: {"total_amount": "total_amount >= 0"},
    ORDER_ITEMS.source: {"quantity": "quantity > 0", "unit_price": "unit_price >= 0"},
    PAYMENTS.source: {"amount": "amount >= 0"},
}
