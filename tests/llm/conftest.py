import pytest

from lapsewatch.llm import frames


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, monkeypatch):
    """Run a test with the default broadcast threshold, then with every lookup treated as too large to broadcast."""
    if request.param == "shuffled":
        monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", -1)
