"""REST paging in waves and keyed fetches."""

import json
import tempfile

from fareline.sources.rest import paginate, trips_from_pages


def test_paging_in_waves_with_a_failed_fetch(spark):
    # A made-up API: endpoint A has 3 pages then an empty one and a stale page; B has none.
    body = json.dumps([{"trip_pickup_date_time": "2009-06-01T11:33:00+00:00", "tip_amt": 1.0}])
    pages = {("A", 1): body, ("A", 2): body, ("A", 3): body, ("A", 4): "[]", ("A", 5): body,
             ("B", 1): "[]"}
    failed_once = {("A", 2)}

    def fetch(endpoint, page):
        if (endpoint, page) in failed_once and page % 2 == 0 and fetch.calls.setdefault((endpoint, page), 0) == 0:
            fetch.calls[(endpoint, page)] = 1
            return 503, None
        return 200, pages.get((endpoint, page), "[]")
    fetch.calls = {}
    stage = tempfile.mkdtemp(prefix="fareline-pages-")
    endpoints = spark.createDataFrame([("A",), ("B",)], "endpoint string")
    fetched = paginate(spark, endpoints, fetch, f"{stage}/pages", wave=2)
    trips = trips_from_pages(fetched)
    assert sorted((r["endpoint"], r["page"]) for r in trips.collect()) == [("A", 1), ("A", 2), ("A", 3)]


def test_keyed_fetch_parses_books(spark):
    # A made-up books API answering any comma-joined id list.
    def fetch(ids):
        return json.dumps({k: {"title": k, "authors": [{"name": "A", "url": "u"}]} for k in ids.split(",")})
    from fareline.sources.books import author_table, books, fetch_keyed
    ids = spark.createDataFrame([(f"bk:{i}",) for i in range(45)], "id string").repartition(3)
    got = author_table(books(fetch_keyed(ids, fetch, batch_size=10)))
    assert got.select("book_key").distinct().count() == 45


def test_a_page_that_keeps_failing_ends_the_load(spark):
    import pytest
    from fareline.sources.rest import FetchFailed

    def fetch(endpoint, page):
        return (503, None) if page == 2 else (200, "[]" if page > 3 else '[{"vendor_name": "a"}]')
    endpoints = spark.createDataFrame([("/trips",)], "endpoint string")
    with pytest.raises(FetchFailed, match="/trips page 2"):
        paginate(spark, endpoints, fetch, tempfile.mkdtemp(prefix="fareline-pages-") + "/pages", wave=4)
