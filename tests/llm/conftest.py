import pyarrow.parquet as pq
import pytest

from segmentry.operators import joins


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, monkeypatch):
    """Run a test with broadcast joins, and again with thresholds lowered to force shuffle joins with hot keys."""
    if request.param == "shuffled":
        monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
        monkeypatch.setattr(joins, "BYTES_PER_TASK", 0)
        monkeypatch.setattr(joins, "ROWS_PER_TASK", 25)


@pytest.fixture(scope="session")
def sample_rows(small_dir):
    table = pq.read_table(f"{small_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
