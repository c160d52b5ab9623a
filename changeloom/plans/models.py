"""Define the warehouse's 21 relations and their dependencies, and build them from one log."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from changeloom.entities import (
    CUSTOMERS,
    DIMENSION_ENTITIES,
    ENTITIES,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    Entity,
)
from changeloom.operators import checked_staging, facts, staging
from changeloom.operators.calendar import DateRange, dim_date
from changeloom.operators.history import dimension
from changeloom.operators.state import apply_events, current_state, get_latest_state
from changeloom.plans.staged_log import StagedLog
from changeloom.session import run_together
from changeloom.sources.folders import Folder, materialize

VIEW = "view"
TABLE = "table"
CALENDAR = "dim_date"


@dataclass(frozen=True)
class Model:
    """A warehouse relation. `define` derives its DataFrame from a build's other relations."""

    name: str
    layer: str
    kind: str
    id_column: str
    define: Callable[[Build], DataFrame]


def _entity_models(entity: Entity) -> list[Model]:
    return [
        Model(
            entity.staged, "stg", VIEW, entity.key, lambda build: build.staged(entity)
        ),
        Model(
            entity.events, "int", VIEW, entity.key, lambda build: build.events(entity)
        ),
        Model(
            entity.current, "int", TABLE, entity.key, lambda build: build.state(entity)
        ),
    ]


def _mart_model(
    name: str, id_column: str, transform: Callable[..., DataFrame], *inputs: str
) -> Model:
    return Model(
        name, "marts", TABLE, id_column, lambda build: transform(*build.each(*inputs))
    )


def _dimension_model(entity: Entity) -> Model:
    return _mart_model(
        entity.dimension, entity.key, partial(dimension, entity=entity), entity.events
    )


def _fact_model(
    entity: Entity, transform: Callable[..., DataFrame], *inputs: str
) -> Model:
    return _mart_model(entity.fact, entity.key, transform, entity.current, *inputs)


MODELS = {
    model.name: model
    for model in (
        *(model for entity in ENTITIES for model in _entity_models(entity)),
        *map(_dimension_model, DIMENSION_ENTITIES),
        Model(
            CALENDAR,
            "marts",
            TABLE,
            "date_sk",
            lambda build: dim_date(build.spark, build.days),
        ),
        _fact_model(ORDERS, facts.fct_orders, CUSTOMERS.dimension, CALENDAR),
        _fact_model(
            ORDER_ITEMS, facts.fct_order_items, ORDERS.fact, PRODUCTS.dimension
        ),
        _fact_model(
            PAYMENTS, facts.fct_payments, ORDERS.fact, CUSTOMERS.dimension, CALENDAR
        ),
    )
}
VIEWS = tuple(name for name, model in MODELS.items() if model.kind == VIEW)
TABLES = tuple(name for name, model in MODELS.items() if model.kind == TABLE)
DIMENSIONS = tuple(entity.dimension for entity in DIMENSION_ENTITIES)
CURRENT_STATES = tuple(entity.current for entity in ENTITIES)
# The relations that an `IncrementalBuild` reuses from the previous build.
INCREMENTAL_INPUTS = (
    *CURRENT_STATES,
    *(entity.events for entity in DIMENSION_ENTITIES),
)


class Build(Mapping[str, DataFrame]):
    """The relations derived from one log, each built on first access.

    Those named in `to_store` are materialized to `<path>/<layer>/<name>` and read back downstream,
    so they are computed once and losing an executor only affects the current step. The others stay
    lazy and are inlined into downstream query plans. `path` must not contain a previous build.
    """

    def __init__(
        self,
        log: DataFrame,
        path: str,
        date_range: DateRange = DateRange(),
        to_store: Iterable[str] = TABLES,
    ) -> None:
        self.spark = log.sparkSession
        self.log = log
        self.folder = Folder(self.spark, path)
        self.days = date_range
        self.to_store = frozenset(to_store)
        self.stored: dict[str, DataFrame] = {}
        self._made: dict[str, Future[DataFrame]] = {}

    def __getitem__(self, name: str) -> DataFrame:
        def build_relation() -> DataFrame:
            df = MODELS[name].define(self)
            return (
                self.store(MODELS[name].layer, name, df)
                if name in self.to_store
                else df
            )

        return self._once(name, build_relation)

    def __iter__(self) -> Iterator[str]:
        return iter(MODELS)

    def __len__(self) -> int:
        return len(MODELS)

    def relations(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Build the named relations concurrently."""
        names = list(dict.fromkeys(names))
        dfs = run_together(
            self.spark, *(partial(self.__getitem__, name) for name in names)
        )
        return dict(zip(names, dfs))

    def each(self, *names: str) -> list[DataFrame]:
        """Like `relations`, but return a list in the order of `names`."""
        return list(self.relations(names).values())

    def store(self, layer: str, name: str, df: DataFrame) -> DataFrame:
        """Write a table for this build and register it in `stored` under `<layer>/<name>`."""
        location = f"{layer}/{name}"
        self.stored[location] = (self.folder / location).store(df)
        return self.stored[location]

    def records(self) -> DataFrame:
        """Return the log, or its staged rows if available, for queries that need no payload."""
        return self.log

    def staged(self, entity: Entity) -> DataFrame:
        return staging.stage(self.log, entity)

    def events(self, entity: Entity) -> DataFrame:
        return staging.extract_entity_events(self.log, entity)

    def state(self, entity: Entity) -> DataFrame:
        return current_state(self.log, entity)

    def _once(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Run `compute` in the first thread to request `name`; all share its result or error."""
        new_future: Future[DataFrame] = Future()
        cached_future = self._made.setdefault(name, new_future)
        if cached_future is new_future:
            try:
                new_future.set_result(compute())
            except BaseException as exc:
                new_future.set_exception(exc)
        return cached_future.result()


class TypeCheckedBuild(Build):
    """A build that also detects values that fail type conversion.

    This needs every record's before and after images, so the log is read and parsed once into
    scratch storage and all relations are derived from there. If given, `staged_log` replaces the
    scratch storage, and only the records missing from it are parsed.
    """

    def __init__(
        self,
        log: DataFrame,
        path: str,
        date_range: DateRange = DateRange(),
        to_store: Iterable[str] = TABLES,
        staged_log: StagedLog | None = None,
    ) -> None:
        super().__init__(log, path, date_range, to_store)
        self._staged_log = staged_log

    def records(self) -> DataFrame:
        return self._parsed()

    def staged(self, entity: Entity) -> DataFrame:
        return checked_staging.select_staged_entity(self._parsed(), entity)

    def events(self, entity: Entity) -> DataFrame:
        return staging.events_from_staged(self[entity.staged], entity)

    def state(self, entity: Entity) -> DataFrame:
        return get_latest_state(self[entity.events], entity)

    def unconvertible_values(self) -> DataFrame:
        return checked_staging.list_conversion_errors(self._parsed())

    def _parsed(self) -> DataFrame:
        def parse() -> DataFrame:
            if self._staged_log:
                return self._staged_log.catch_up(self.log)
            return materialize(checked_staging.stage_all(self.log), ["kafka_topic"])

        return self._once("parsed", parse)


class IncrementalBuild(Build):
    """A build that extends the log of `previous_build` with `new_rows`, reusing events and state.

    If the previous build stores `INCREMENTAL_INPUTS`, only the new rows are parsed.
    """

    def __init__(
        self,
        previous_build: Build,
        new_rows: DataFrame,
        path: str,
        to_store: Iterable[str] = TABLES,
    ) -> None:
        super().__init__(
            previous_build.log.unionByName(new_rows),
            path,
            previous_build.days,
            to_store,
        )
        self._earlier = previous_build
        self._new_rows = new_rows

    def events(self, entity: Entity) -> DataFrame:
        return self._earlier[entity.events].unionByName(self._new_events(entity))

    def state(self, entity: Entity) -> DataFrame:
        return apply_events(
            self._earlier[entity.current], self._new_events(entity), entity
        )

    def _new_events(self, entity: Entity) -> DataFrame:
        return self._once(
            f"new_{entity.events}",
            lambda: staging.extract_entity_events(self._new_rows, entity),
        )
