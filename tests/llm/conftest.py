"""Fixtures that lower limits so small inputs exercise the large-table code paths."""

import pytest

from wordtide.llm import parcels


@pytest.fixture
def many_hops(monkeypatch):
    """Limit the fan-out so entries are routed to their buckets in two hops."""
    monkeypatch.setattr(parcels, "MAX_FAN_OUT", 3)
