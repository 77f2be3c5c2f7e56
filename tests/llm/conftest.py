import pytest

from docmart.llm.support import packed


@pytest.fixture
def small_buckets(monkeypatch):
    """Lower the bucket size so that even a small corpus spans many buckets and shards."""
    monkeypatch.setattr(packed, "BUCKET_RECORDS", 500)


@pytest.fixture(params=["unique", "repeated and null"])
def ids_for(request):
    """Return a function mapping texts to duplicate and null IDs, or to None for the default unique IDs."""
    return lambda texts: (
        None
        if request.param == "unique"
        else [(None, 1, 1)[i % 3] for i in range(len(texts))]
    )
