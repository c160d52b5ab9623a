from __future__ import annotations

import os

import pytest

from changeloom.llm.lookups import BROADCAST_BYTES


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request: pytest.FixtureRequest, configure) -> None:
    """Run the test once with broadcast lookup joins and once with the salted join fallback."""
    if request.param == "salted":
        configure({BROADCAST_BYTES.name: -1})


@pytest.fixture
def eight_tasks(configure) -> None:
    """Keep small inputs in eight partitions to simulate the parallelism of large datasets."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.files.minPartitionNum": 8,
        }
    )


@pytest.fixture(scope="session")
def sample(data_root: str) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def tokenizers() -> None:
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
