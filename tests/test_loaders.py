"""REST trips, books, players and the payment seed against DuckDB statements."""

import pytest

from fareline.jobs import loaders as jobs
from fareline.operators.quality import CheckFailed
from fareline.plans import players, rest_trips as rt
from fareline.sources import books
from tests.oracle import assert_same, duck


def test_rest_trips(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same(jobs.rest_trips_load(spark, folder), rt.REST_TRIPS_LOAD_SQL, folder)
        assert_same(jobs.dataset_time_span(spark, folder), rt.DATASET_TIME_SPAN_SQL, folder)
        assert_same(jobs.credit_card_percent(spark, folder), rt.CREDIT_CARD_PERCENT_SQL, folder)
        assert_same(jobs.total_tips(spark, folder), rt.TOTAL_TIPS_SQL, folder)
        assert_same(jobs.daily_passengers_revenue(spark, folder), rt.DAILY_PASSENGERS_REVENUE_SQL,
                    folder, ordered=True)
        assert_same(jobs.daily_avg_distance(spark, folder), rt.DAILY_AVG_DISTANCE_SQL, folder, ordered=True)
        assert_same(jobs.payment_type_share(spark, folder), rt.PAYMENT_TYPE_SHARE_SQL, folder)


def test_paging_stops_at_first_empty_page(spark):
    # Made-up pages: full, full, empty, then a stale full page that must be ignored.
    rec = '[{"trip_pickup_date_time":"2009-06-01T11:33:00+00:00","payment_type":"Credit","tip_amt":1.0}]'
    pages = spark.createDataFrame([
        (1, "/e", 1, 200, None, rec), (2, "/e", 2, 503, None, None), (3, "/e", 2, 200, None, rec),
        (4, "/e", 3, 200, None, "[]"), (5, "/e", 4, 200, None, rec)],
        "page_id long, endpoint string, page int, status int, fetched_at timestamp, body string")
    from fareline.sources.rest import trips_from_pages
    rows = trips_from_pages(pages).collect()
    assert sorted(r["page"] for r in rows) == [1, 2]
    assert rows[0]["rate_code"] is None and "mta_tax" in rows[0].asDict()


def test_books(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same(jobs.books_authors_load(spark, folder), books.BOOKS_AUTHORS_LOAD_SQL, folder)
        top = jobs.top_authors(spark, folder).collect()
        con = duck(folder)
        counts = [r[0] for r in con.execute(
            f"SELECT count(DISTINCT book_key) c FROM ({books.BOOKS_AUTHORS_LOAD_SQL}) GROUP BY name "
            "ORDER BY c DESC LIMIT 10").fetchall()]
        assert [r["book_count"] for r in top] == counts


def test_players(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same(jobs.player_name_counts(spark, folder), players.PLAYER_NAME_COUNTS_SQL, folder)
        loaded = jobs.player_profiles_load(spark, folder)
        con = duck(folder)
        assert loaded.count() == con.execute("SELECT count(DISTINCT player_id) FROM player_profiles").fetchone()[0]
        checks = {(r["check"], r["column"]): r for r in jobs.player_stats_checks(spark, folder).collect()}
        nulls = con.execute("SELECT count(*) FROM (SELECT DISTINCT name FROM player_profiles) WHERE name IS NULL").fetchone()[0]
        assert checks[("not_null", "name")]["violations"] == nulls
        assert checks[("unique", "name")]["passed"]
        assert checks[("positive", "player_count")]["passed"]
        assert checks[("custom", "row count greater than one")]["passed"]


def test_payment_seed(spark, sf001):
    rows = jobs.payment_lookup_seed(spark, sf001).collect()
    assert sorted((r["payment_type_id"], r["payment_type_name"]) for r in rows)[:3] == [
        (0, "Unknown"), (1, "Credit card"), (2, "Cash")]


def test_seed_rejects_repeated_id(spark):
    from fareline.operators.quality import raise_on_failure, run_checks, Check
    df = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c")], "payment_type_id int, payment_type_name string")
    with pytest.raises(CheckFailed):
        raise_on_failure(run_checks(df, [Check("not_null", "payment_type_id"), Check("unique", "payment_type_id")]))


def test_authors_merged(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same(jobs.authors_merged(spark, folder), books.AUTHORS_MERGED_SQL, folder)


def test_card_share_without_trips(spark):
    from fareline.plans import rest_trips
    assert rest_trips.credit_card_percent(spark.createDataFrame([], "payment_type string")).first()[0] is None
