"""Shared fixtures for the corpus tests."""

import pytest

from claimsift.sources import scratch


@pytest.fixture
def no_broadcasts(monkeypatch):
    """Disable lookup broadcasts to force the shuffle joins used for a large corpus."""
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", -1)
