import pytest

from eventdock.session import overridden


@pytest.fixture
def nothing_broadcast(spark, monkeypatch):
    """Disable broadcasting to force the query plans used for large tables."""
    monkeypatch.setattr("eventdock.llm.tables.MAX_BROADCAST_VALUES", -1)
    monkeypatch.setattr("eventdock.operators.skew.MAX_BROADCAST_ROWS", -1)
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(params=["broadcast", "shuffled"])
def either_plan(request):
    if request.param == "shuffled":
        request.getfixturevalue("nothing_broadcast")
