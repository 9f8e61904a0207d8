import pytest

from tests.builders import read_rows


@pytest.fixture(scope="session")
def sample_texts(shop_data) -> dict:
    """Return 1,000 texts by ``doc_id``, including duplicates, shared passages and junk content."""
    return {row["doc_id"]: row["text"] for row in read_rows(shop_data, "documents")}


@pytest.fixture(autouse=True)
def few_tasks(setting):
    setting("spark.sql.shuffle.partitions", 3)


@pytest.fixture
def as_if_large(setting):
    """Force large-data code paths: no broadcasts, no partition coalescing, small Arrow batches."""
    setting("spark.ordertide.broadcastLimitBytes", -1)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 16)
