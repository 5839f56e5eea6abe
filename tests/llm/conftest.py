import pytest
from pyspark.sql import functions as F

from dimlake.llm.inbox import TASK_COLUMN, Inbox


@pytest.fixture(scope="session")
def corpus_dir(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture
def misdirected_inboxes(monkeypatch):
    """Route responses to the wrong task, simulating a partitioning change between input scans."""
    original_store = Inbox.store

    def store_with_task_offset(df, path):
        shift = "bitmap" not in df.columns
        return original_store(
            df.withColumn(TASK_COLUMN, F.col(TASK_COLUMN) + int(shift)), path
        )

    monkeypatch.setattr(Inbox, "store", store_with_task_offset)
