import pytest

from tablewright.llm.support import parcels, passages, sharded, signature_tree, tiles
from tablewright.operators import joins


@pytest.fixture
def tiny_tasks(monkeypatch):
    """Lower per-task size limits so that small inputs exercise the sharding, tiling and salting code paths."""
    for module, name, value in [
        (parcels, "BYTES_PER_BLOCK", 3_000),
        (parcels, "ENTRIES_IN_MEMORY", 500),
        (sharded, "KEYS_PER_SHARD", 1_000),
        (tiles, "WEIGHT_PER_PART", 4_000),
        (signature_tree, "SETS_PER_LEAF", 3),
        (passages, "BYTES_PER_PART", 400),
        (passages, "WINDOWS_PER_PASSAGE", 200),
        (joins, "BROADCAST_BYTES", 0),
        (joins, "ROWS_PER_SALT", 20),
    ]:
        monkeypatch.setattr(module, name, value)


@pytest.fixture(scope="session")
def given_texts(database):
    return dict(database.sql("SELECT doc_id, text FROM documents").fetchall())
