"""Build, test and publish the warehouse.

Each build is written to its own numbered directory and published by writing a manifest last.
Readers use the latest manifest, so publishing is atomic and they never see a mix of builds.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, lit
from pyspark.sql.types import StructType

from changeloom.entities import ENTITIES
from changeloom.frames import with_labels, create_literal_df, union_all
from changeloom.operators.calendar import DateRange
from changeloom.plans.catalog import register_relations
from changeloom.plans.models import MODELS, TABLES, Build, TypeCheckedBuild
from changeloom.plans.quality import offenders, get_prefiltered_relations
from changeloom.plans.quality_report import quality_report
from changeloom.plans.rules import WAREHOUSE_TESTS, DataTest
from changeloom.plans.staged_log import StagedLog
from changeloom.session import run_together
from changeloom.sources.change_log import ChangeLog
from changeloom.sources.folders import Folder, scratch_scope
from changeloom.topics import value_by_topic, filter_by_topics

logger = logging.getLogger(__name__)

REPORTS = "reports"
TEST_RESULTS = "test_results"
UNCONVERTIBLE_VALUES = "unconvertible_values"

_MANIFEST = "manifest.json"
# Staged log parts live outside the build directories so no build depends on an earlier one's.
_STAGED = "staged"


@dataclass(frozen=True)
class Verdict:
    """A build's validation result. Failed builds are still published so failures can be queried."""

    failed_tests: int
    unconvertible_values: int

    @property
    def passed(self) -> bool:
        return not self.failed_tests and not self.unconvertible_values


class Warehouse:
    """Manages the builds under `path`. Only one writer may run at a time.

    With `in_catalog`, each completed rebuild also replaces the relations in the `stg`, `int` and
    `marts` schemas of the Spark catalog. Their staged log is retained for the next rebuild.
    """

    def __init__(
        self, spark: SparkSession, path: str, in_catalog: bool = False
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.in_catalog = in_catalog

    def rebuild(self, log: ChangeLog, date_range: DateRange = DateRange()) -> Verdict:
        """Rebuild every relation from the full log, run the data quality tests and publish."""
        log_df, path = log.read(), self.new_build_path()
        staged_log = self._staged_log(path) if self.in_catalog else None
        build = TypeCheckedBuild(log_df, path, date_range, staged_log=staged_log)

        def run_quality_tests() -> int:
            results_df = quality_report(build)
            return (
                build.store(REPORTS, TEST_RESULTS, results_df)
                .filter("NOT passed")
                .count()
            )

        def run_type_checks() -> int:
            return build.store(
                REPORTS, UNCONVERTIBLE_VALUES, build.unconvertible_values()
            ).count()

        with scratch_scope():
            result = Verdict(
                *run_together(self.spark, run_quality_tests, run_type_checks)
            )
        staged_parts = staged_log.parts if staged_log else []
        self.publish(build, log, result, staged_parts)
        if self.in_catalog:
            register_relations(build.folder, staged_parts)
        if not result.passed:
            logger.warning("the build at %s failed: %s", build.folder.path, result)
        return result

    def new_build_path(self) -> str:
        """Create the next numbered build directory and return its path."""
        return self.folder.next_numbered("build").create().path

    def publish(
        self,
        build: Build,
        log: ChangeLog,
        result: Verdict | None = None,
        staged_parts: Sequence[Folder] = (),
    ) -> None:
        """Materialize the tables of a build at `new_build_path`, then publish its manifest."""
        build.relations(TABLES)
        log_paths = {"path": log.path, "archive": log.archive}
        manifest = {
            "log": {
                name: Folder(self.spark, path).uri
                for name, path in log_paths.items()
                if path
            },
            "schemas": {
                table_path: df.schema.jsonValue()
                for table_path, df in build.stored.items()
            },
            "verdict": result and asdict(result),
            "staged_parts": [part.name for part in staged_parts],
        }
        build.folder.write_text(_MANIFEST, json.dumps(manifest))

    def published(self) -> Release:
        """Return the latest published build, which remains readable after it is superseded."""
        for folder in reversed(self.folder.numbered()):
            if folder.holds(_MANIFEST):
                return Release(folder)
        raise FileNotFoundError(f"no build has been published at {self.folder.path}")

    def superseded(self) -> list[str]:
        """List the directories used only by earlier builds.

        Nothing is deleted; callers should expire them once their readers have finished.
        """
        latest_release = self.published()
        active_parts = self._staged_parts(latest_release)
        folders = [*self.folder.numbered(), *(self.folder / _STAGED).numbered()]
        older_folders = (
            folder for folder in folders if folder.name < latest_release.folder.name
        )
        return [folder.path for folder in older_folders if folder not in active_parts]

    def _staged_log(self, build_path: str) -> StagedLog:
        """Return the last published staged log for the build at `build_path` to append to."""
        try:
            parts = self._staged_parts(self.published())
        except FileNotFoundError:
            parts = []
        return StagedLog(
            parts, self.folder / _STAGED / Folder(self.spark, build_path).name
        )

    def _staged_parts(self, release: Release) -> list[Folder]:
        return [self.folder / _STAGED / name for name in release.staged_parts]


class Release:
    """A published warehouse build."""

    def __init__(self, folder: Folder) -> None:
        self.spark = folder.spark
        self.folder = folder
        self._manifest = json.loads(folder.read_text(_MANIFEST))

    @property
    def verdict(self) -> Verdict | None:
        """The build's validation result, or `None` if it was not tested."""
        result = self._manifest["verdict"]
        return result and Verdict(**result)

    @property
    def staged_parts(self) -> list[str]:
        """The names of the staged log parts; empty unless built with `in_catalog`."""
        return self._manifest.get("staged_parts", [])

    def table(self, name: str) -> DataFrame:
        """Read one of the 11 tables, or the `TEST_RESULTS` or `UNCONVERTIBLE_VALUES` report."""
        table_path = f"{MODELS[name].layer if name in MODELS else REPORTS}/{name}"
        schema = StructType.fromJson(self._manifest["schemas"][table_path])
        return self.spark.read.schema(schema).parquet((self.folder / table_path).path)

    def log(self) -> DataFrame:
        """Read the current contents of the build's source change log."""
        return ChangeLog(self.spark, **self._manifest["log"]).read()

    def open(self) -> dict[str, DataFrame]:
        """Register all 21 relations as `<layer>_<relation>` temp views and return them.

        The staging and event views read the current log, not a build-time snapshot.
        """
        relations = PublishedBuild(self).relations(MODELS)
        for name, df in relations.items():
            df.createOrReplaceTempView(f"{MODELS[name].layer}_{name}")
        return relations

    def offenders(self, tests: Sequence[DataTest] = WAREHOUSE_TESTS) -> DataFrame:
        """Run `tests` against the relations' current data and return one row per violation."""
        names = [*TABLES, *(test.relation for test in tests)]
        return offenders(
            get_prefiltered_relations(PublishedBuild(self), names), dict.fromkeys(tests)
        )

    def summary(self) -> DataFrame:
        """Count rows, deleted rows, tests and failed tests for each relation of a tested build."""
        tables = {name: self.table(name) for name in TABLES}
        soft_delete_relations = {
            name for name, df in tables.items() if "is_deleted" in df.columns
        }
        soft_delete_relations |= {entity.events for entity in ENTITIES}
        metadata_df = create_literal_df(
            self.spark,
            [
                (name, model.layer, model.kind, name in soft_delete_relations)
                for name, model in MODELS.items()
            ],
            {
                "relation": "string",
                "layer": "string",
                "kind": "string",
                "has_flag": "boolean",
            },
        )
        default_flag = lit(False).alias("is_deleted")
        delete_flags_df = union_all(
            with_labels(
                df.select(
                    "is_deleted" if name in soft_delete_relations else default_flag
                ),
                relation=name,
            )
            for name, df in tables.items()
        )
        aggs = count("*").alias("size"), count_if("is_deleted").alias("deleted")
        row_counts_df = (
            delete_flags_df.groupBy("relation").agg(*aggs).union(view_sizes(self.log()))
        )
        test_counts_df = (
            self.table(TEST_RESULTS)
            .groupBy("relation")
            .agg(
                count("*").alias("tests"),
                count_if(~col("passed")).alias("failed_tests"),
            )
        )
        return (
            metadata_df.join(row_counts_df, "relation", "left")
            .join(test_counts_df, "relation", "left")
            .selectExpr(
                "relation",
                "layer",
                "kind",
                "coalesce(size, 0) AS row_count",
                "IF(has_flag, coalesce(deleted, 0), NULL) AS deleted_rows",
                "tests",
                "failed_tests",
            )
        )


class PublishedBuild(Build):
    """Adapts a release to the `Build` interface, using its stored tables and views over its log.

    Reports can be written under `path`.
    """

    def __init__(self, release: Release, path: str | None = None) -> None:
        super().__init__(release.log(), path or release.folder.path, to_store=())
        self._release = release

    def __getitem__(self, name: str) -> DataFrame:
        return (
            self._release.table(name) if name in TABLES else super().__getitem__(name)
        )


def view_sizes(log_df: DataFrame) -> DataFrame:
    """Count total (`size`) and `deleted` rows per non-empty view in a single log scan."""
    topic_counts_df = (
        filter_by_topics(log_df)
        .groupBy("kafka_topic")
        .agg(
            expr("count(*) AS records"),
            expr("count_if(NOT is_tombstone) AS changes"),
            expr("count_if(NOT is_tombstone AND op = 'd') AS deletes"),
        )
    )
    view_counts_df = topic_counts_df.withColumns(
        {
            "staged": value_by_topic(
                log_df.sparkSession, lambda entity: lit(entity.staged)
            ),
            "events": value_by_topic(
                log_df.sparkSession, lambda entity: lit(entity.events)
            ),
        }
    )
    return view_counts_df.selectExpr(
        "stack(2, staged, records, 0L, events, changes, deletes) AS (relation, size, deleted)"
    )
