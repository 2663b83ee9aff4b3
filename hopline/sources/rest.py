"""A paged JSON endpoint as a Spark data source: one input partition, and one task, per page.

Each task requests its page with a timeout and retries responses that ask for it (429 and
5xx) with exponential backoff. Every response it receives becomes a row with the columns of
a fetch log (``request_id, url, page, per_page, requested_at, status_code, content_type,
body``), so failed attempts are kept for the quarantine report rather than stored as data.
A page that still fails after the retries, by its status or the network, raises. This fails the task
(and, once Spark's task retries are spent, the job) instead of silently losing a page. With
``failures="report"`` a page that ends in an error status leaves its answers as rows instead;
``hopline.operators.feed.failed_pages`` lists such pages.

Task retries repeat requests; land the fetch once and read the landed copy afterwards.
"""

from __future__ import annotations

import json
import time
import urllib.error
import urllib.request
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from hopline.operators.feed import with_parse
from hopline.session import stored

RESPONSE_SCHEMA = (
    "request_id long, url string, page int, per_page int, requested_at timestamp, "
    "status_code int, content_type string, body string"
)
RETRY_STATUSES = {429, 500, 502, 503, 504}


class PageRequest(InputPartition):
    def __init__(self, index: int, url: str, page: int | None, per_page: int | None):
        super().__init__(index)
        self.index = index
        self.url = url
        self.page = page
        self.per_page = per_page


def page_urls(base: str, pages: int, per_page: int = 50, first: int = 1) -> list[str]:
    """URLs of ``pages`` pages of a paged endpoint, from page ``first`` on."""
    sep = "&" if "?" in base else "?"
    return [f"{base}{sep}page={p}&per_page={per_page}" for p in range(first, first + pages)]


def _query_int(url: str, name: str) -> int | None:
    from urllib.parse import parse_qs, urlparse

    values = parse_qs(urlparse(url).query).get(name)
    return int(values[0]) if values and values[0].isdigit() else None


class RestJsonReader(DataSourceReader):
    def __init__(self, options: dict):
        self.urls = json.loads(options["urls"])
        self.timeout = float(options.get("timeout", "30"))
        self.retries = int(options.get("retries", "3"))
        self.backoff = float(options.get("backoff", "1.0"))
        self.failures = options.get("failures", "raise")
        if self.failures not in ("raise", "report"):
            raise ValueError(f"failures must be 'raise' or 'report', not {self.failures!r}")

    def partitions(self):
        return [
            PageRequest(i, u, _query_int(u, "page"), _query_int(u, "per_page"))
            for i, u in enumerate(self.urls)
        ]

    def _fetch(self, url: str):
        try:
            with urllib.request.urlopen(url, timeout=self.timeout) as resp:
                status = getattr(resp, "status", None) or 200
                ctype = resp.headers.get("Content-Type") if resp.headers else None
                return status, ctype or "application/json", resp.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as err:
            body = err.read().decode("utf-8", "replace") if err.fp else ""
            return err.code, err.headers.get("Content-Type") if err.headers else None, body

    def read(self, partition: PageRequest):
        delay = self.backoff
        for attempt in range(self.retries + 1):
            try:
                status, ctype, body = self._fetch(partition.url)
            except (urllib.error.URLError, TimeoutError, OSError):
                if attempt == self.retries:
                    raise
                time.sleep(delay)
                delay *= 2
                continue
            now = datetime.now(timezone.utc).replace(tzinfo=None)
            request_id = (time.time_ns() // 1000) * 1000 + partition.index % 1000
            yield (request_id, partition.url, partition.page, partition.per_page, now, status, ctype, body)
            if status not in RETRY_STATUSES or attempt == self.retries:
                if status >= 400 and self.failures == "raise":
                    raise RuntimeError(f"{partition.url} answered with status {status}")
                return
            time.sleep(delay)
            delay *= 2


class RestJsonSource(DataSource):
    """``spark.read.format("rest_json").option("urls", json_list).load()``."""

    @classmethod
    def name(cls) -> str:
        return "rest_json"

    def schema(self) -> str:
        return RESPONSE_SCHEMA

    def reader(self, schema) -> RestJsonReader:
        return RestJsonReader(self.options)


def read_pages(spark: SparkSession, urls: list[str], timeout: float = 30.0, retries: int = 3,
               backoff: float = 1.0, failures: str = "raise") -> DataFrame:
    """The responses of a paged fetch, one Spark partition per URL."""
    spark.dataSource.register(RestJsonSource)
    return (
        spark.read.format("rest_json")
        .option("urls", json.dumps(list(urls)))
        .option("timeout", str(timeout))
        .option("retries", str(retries))
        .option("backoff", str(backoff))
        .option("failures", failures)
        .load()
    )


def read_feed(spark: SparkSession, base: str, per_page: int = 50, wave: int = 64, **options) -> DataFrame:
    """The responses of a paged endpoint whose number of pages is unknown.

    Pages are fetched in parallel waves of ``wave`` until one of them is an empty array. Each wave is
    stored before it is looked at, so no page is requested again by later steps. Pages after the
    first empty one are left out. A wave without any usable answer raises, as the feed has no end.
    ``options`` are those of ``read_pages``.
    """
    first, waves = 1, []
    while True:
        answers = stored(read_pages(spark, page_urls(base, wave, per_page, first), **options), "fetched-pages")
        waves.append(answers)
        usable = with_parse(answers, require_objects=True).where("usable")
        answered, end = usable.agg(F.count(F.lit(1)), F.min(F.when(F.col("elements") == 0, F.col("page")))).first()
        if not answered:
            raise RuntimeError(f"no page from {first} to {first + wave - 1} of {base} gave an array of records")
        if end is not None:
            return reduce(DataFrame.unionByName, waves).where(F.col("page") <= end)
        first += wave
