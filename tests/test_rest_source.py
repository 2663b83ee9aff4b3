"""The REST source reads pages in parallel; pages are local files here (no server is started)."""

import io
import json
import urllib.error

import pytest
from hopline.session import api_pages
from hopline.sources import rest
from hopline.sources.rest import read_pages


def test_missing_page_fails_the_read(spark, tmp_path):
    url = (tmp_path / "absent.json").as_uri()
    try:
        read_pages(spark, [url], timeout=1, retries=0, backoff=0).collect()
    except Exception as err:
        assert "absent.json" in str(err) or "No such file" in str(err) or "Errno" in str(err)
    else:
        raise AssertionError("a page that cannot be fetched must fail the read")


def read_page(monkeypatch, statuses: list[int], **options) -> list[int]:
    """The statuses that one page's rows have, when its requests are answered with ``statuses`` in turn."""
    answers = iter(statuses)

    def answer(url, timeout):
        raise urllib.error.HTTPError(url, next(answers), "made up for the test", {}, io.BytesIO(b"busy"))

    monkeypatch.setattr(rest.urllib.request, "urlopen", answer)
    reader = rest.RestJsonReader({"urls": '["http://feed.example/?page=1"]', "retries": "2", "backoff": "0", **options})
    return [row[5] for row in reader.read(reader.partitions()[0])]


def test_error_statuses_raise_after_the_retries(monkeypatch):
    with pytest.raises(RuntimeError, match="page=1 answered with status 503"):
        read_page(monkeypatch, [503, 429, 503])
    with pytest.raises(RuntimeError, match="404"):
        read_page(monkeypatch, [404])
    assert read_page(monkeypatch, [503, 429, 503], failures="report") == [503, 429, 503]
    with pytest.raises(ValueError, match="failures"):
        read_page(monkeypatch, [], failures="ignore")
