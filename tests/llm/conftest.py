"""Fixtures for the corpus operators."""

import pytest


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request):
    """Run a test once with broadcast joins and once with shuffle joins."""
    if request.param == "shuffled":
        request.getfixturevalue("as_if_huge")
