"""Fixtures for the corpus operators."""

import pytest

from tests.comparing import configured
from venuelens.llm import lookups
from venuelens.llm.vocabulary import Vocabulary, load_vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return load_vocabulary()


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, spark, monkeypatch):
    """Run a test with both broadcast joins (small inputs) and shuffle joins (large inputs)."""
    if request.param == "shuffled":
        monkeypatch.setattr(lookups, "BROADCAST_BYTES", -1)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
