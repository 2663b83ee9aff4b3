"""From a paged endpoint to landed records, day files and loads by processing day."""

import json
from datetime import date, datetime, timedelta

from hopline import session
from hopline.plans import loads as L
from hopline.plans.stages import Layout, bronze_stage
from hopline.sinks.tables import read_table
from tests.conftest import duck, rows_of_spark

RESPONSE = "request_id long, url string, page int, per_page int, requested_at timestamp, status_code int, content_type string, body string"


def _responses(spark, rows):
    at = datetime(2024, 10, 1, 6)
    data = [(i, f"http://feed.example/{f}?page={p}", p, 50, at, s, "application/json", b) for i, (f, p, s, b) in enumerate(rows)]
    return spark.createDataFrame(data, RESPONSE)


def _walk(responses):
    """Ask page by page, as a client that does not know the feed's length."""
    answers, feeds = {}, set()
    for r in sorted(responses, key=lambda r: (r["requested_at"], r["request_id"])):
        answers.setdefault(r["url"], []).append(r)
        feeds.add(r["url"].replace(f"page={r['page']}", "page={}", 1))
    out = set()
    for feed in feeds:
        page = 1
        while rows := answers.get(feed.format(page)):
            outcome, records, attempts = "failed", 0, 0
            for row in rows:
                attempts += 1
                try:
                    found = json.loads(row["body"]) if row["status_code"] == 200 else None
                except ValueError:
                    found = None
                if isinstance(found, list) and all(isinstance(x, dict) for x in found):
                    outcome, records = ("landed", len(found)) if found else ("empty", 0)
                    break
            out.add((rows[0]["url"], page, attempts, outcome, records))
            if outcome == "empty":
                break
            page += 1
    return out


def test_feeds_are_walked_to_their_ends(spark, sf001, odd):
    for root in (sf001, odd):
        want = _walk(session.api_pages(spark, root).collect())
        assert {tuple(r) for r in L.endpoint_to_landing(spark, root).collect()} == want


def test_each_response_is_landed_or_quarantined(spark, tmp_path):
    # Made-up answers: one good page, an array of numbers, an error object, a cut body.
    responses = _responses(spark, [("a", 1, 200, '[{"id":"x"}]'), ("a", 2, 200, "[1,2]"), ("a", 3, 200, '{"message":"no"}'), ("a", 4, 200, "[{")])
    layout = Layout(str(tmp_path))
    for _ in range(2):
        bronze_stage(responses, layout, "2024-10-01")
    assert [r["id"] for r in spark.read.json(layout.bronze).collect()] == ["x"]
    rejected = read_table(spark, layout.quarantine).collect()
    assert {(r["request_id"], r["reason"]) for r in rejected} == {(1, "not_objects"), (2, "not_array"), (3, "not_json")}


def test_day_documents_load_with_their_file_names(spark, tmp_path):
    record = {"id": "007", "name": " Zoë\n", "country": "", "phone": None}
    for name in ("feed 1_20240901.json", "feed_backup.json", "feed_20240931.json"):
        (tmp_path / name).write_text(json.dumps([record, record], indent=4))
    rows = L.day_document_load(spark, str(tmp_path)).collect()
    assert len(rows) == 2
    assert {(r["file_name"], r["id"], r["name"], r["country"], r["phone"], r["snapshot_date"]) for r in rows} == {
        ("feed 1_20240901.json", "007", " Zoë\n", "", None, date(2024, 9, 1))
    }


def test_loads_by_processing_day(spark, sf001):
    files = duck(sf001, r"""SELECT file_name, strptime(regexp_extract(file_name, '_([0-9]{8})\.json$', 1), '%Y%m%d')::DATE,
        min(landed_at)::DATE FROM brewery_records WHERE regexp_matches(file_name, '_[0-9]{8}\.json$') GROUP BY 1, 2""").rows
    mark, loads = date(1900, 1, 1), {}
    for day in sorted({f[2] for f in files}):
        chosen = [f[0] for f in files if f[2] <= day and f[1] > mark]
        for name in chosen:
            loads.setdefault(name, []).append(day)
        mark = day if chosen else mark
    want = {(n, d, a, min(loads.get(n, [None])), len(loads.get(n, []))) for n, d, a in files}
    assert {tuple(r) for r in L.processing_date_loads(spark, sf001).collect()} == want
    assert max(a - d for _, d, a in files) > timedelta(0)


def test_partition_sizes_add_up(spark, sf001):
    sizes = L.silver_partition_sizes(spark, sf001)
    assert rows_of_spark(sizes.drop("files")) == rows_of_spark(L.partitioned_overwrite(spark, sf001))
    assert sizes.where("files < 1 OR files > rows").isEmpty()
