from collections.abc import Iterator

import pytest

from labmart.llm import frames
from labmart.operators import joins
from tests.support import settings


@pytest.fixture
def nothing_is_small(spark, monkeypatch) -> Iterator[None]:
    """Force the large-table code paths: disable broadcast joins and salt every repeated key."""
    for module in (frames, joins):
        monkeypatch.setattr(module, "SMALL_BYTES", -1)
    monkeypatch.setattr(frames, "ROWS_PER_SALT", 1)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
