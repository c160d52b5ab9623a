"""Library settings, read from the Spark session config so that they can be set with `--conf`."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Generic, TypeVar

from pyspark.sql import SparkSession

Value = TypeVar("Value", int, str)


@dataclass(frozen=True)
class Setting(Generic[Value]):
    name: str
    default: Value

    def get(self, spark: SparkSession) -> Value:
        return type(self.default)(spark.conf.get(self.name, str(self.default)))


# The CDC source database and schema. A table's topic is `<database>.<schema>.<table>`.
DATABASE = Setting("spark.changeloom.database", "shop")
SCHEMA = Setting("spark.changeloom.schema", "public")

# The remaining settings tune how work is distributed across tasks. They do not affect results.

# For window functions, a key with several times this many rows is split into slices near this size.
SLICE_ROWS = Setting("spark.changeloom.sliceRows", 20_000)
# A key with more versions than this is joined on time buckets instead of against every version.
LONG_HISTORY = Setting("spark.changeloom.longHistory", 512)
# Maximum micro-batch size per core: bytes for file sources, records for Kafka.
BATCH_BYTES_PER_CORE = Setting("spark.changeloom.batchBytesPerCore", 32 << 20)
BATCH_RECORDS_PER_CORE = Setting("spark.changeloom.batchRecordsPerCore", 250_000)
