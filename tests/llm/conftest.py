"""Fixtures for the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pytest

from tests.support import using_settings
from tvmeasure.operators import skew


@pytest.fixture
def no_broadcasts(spark, monkeypatch) -> Iterator[None]:
    """Disable broadcast joins and lower the hot-key threshold to simulate a large skewed corpus."""
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", -1)
    with using_settings(
        spark, {skew.HOT_KEY_ROWS_CONF: 10, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        yield
