import random

import pytest

from curbside.operators import joins


@pytest.fixture
def dice() -> random.Random:
    return random.Random(7)


@pytest.fixture(params=[joins.MIN_SHARE_ROWS, 1], ids=["plain", "salted"])
def either_join(request, monkeypatch) -> None:
    """Run a test twice: with the default skew threshold, then with hot keys salted even in tiny tables."""
    monkeypatch.setattr(joins, "MIN_SHARE_ROWS", request.param)
