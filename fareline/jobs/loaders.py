"""Loader jobs: REST trips and the questions over them, books, players and the payment seed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.jobs.warehouse import typed_payment_lookup
from fareline.operators.materialize import replace_table
from fareline.operators.quality import Check, raise_on_failure, run_checks
from fareline.plans import players, rest_trips
from fareline.session import prepare
from fareline.sources import books, nested, profiles, rest
from fareline.tables import Workspace, read_table


def _rest_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rest.trips_from_pages(read_table(spark, tables_dir, "api_pages"))


def rest_trips_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads the REST trips into a table, replacing it, and returns the table."""
    prepare(spark)
    ws = Workspace(spark, "rest_trips", tables_dir)
    replace_table(ws, _rest_trips(spark, tables_dir), "trips")
    return ws.table("trips")


def dataset_time_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return rest_trips.dataset_time_span(_rest_trips(spark, tables_dir))


def credit_card_percent(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return rest_trips.credit_card_percent(_rest_trips(spark, tables_dir))


def total_tips(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return rest_trips.total_tips(_rest_trips(spark, tables_dir))


def daily_passengers_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return rest_trips.daily_passengers_revenue(_rest_trips(spark, tables_dir))


def daily_avg_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return rest_trips.daily_avg_distance(_rest_trips(spark, tables_dir))


def payment_type_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return rest_trips.payment_type_share(_rest_trips(spark, tables_dir))


def _book_tables(spark: SparkSession, tables_dir: str) -> Workspace:
    """Writes the book (parent) and author (child) tables, replacing both."""
    ws = Workspace(spark, "books", tables_dir)
    distinct = books.books(read_table(spark, tables_dir, "book_responses"))
    replace_table(ws, books.book_table(distinct), "books")
    replace_table(ws, books.author_table(distinct), "books__authors")
    return ws


def books_authors_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return _book_tables(spark, tables_dir).table("books__authors")


def top_authors(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    prepare(spark)
    return books.top_authors(_book_tables(spark, tables_dir).table("books__authors"), k)


def authors_merged(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return books.merged_authors(_book_tables(spark, tables_dir).table("books__authors"))


def player_profiles_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    ws = Workspace(spark, "players", tables_dir)
    replace_table(ws, players.latest_profiles(read_table(spark, tables_dir, "player_profiles")), "players")
    return ws.table("players")


def _name_counts(spark: SparkSession, tables_dir: str) -> Workspace:
    ws = Workspace(spark, "players", tables_dir)
    replace_table(ws, players.player_name_counts(read_table(spark, tables_dir, "player_profiles")),
                  "player_stats")
    return ws


def player_name_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return _name_counts(spark, tables_dir).table("player_stats")


def player_stats_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    ws = _name_counts(spark, tables_dir)
    return run_checks(ws.table("player_stats"), players.player_stats_checks(ws.name("player_stats")))


def payment_lookup_seed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads the payment lookup as a typed table; the load fails on a NULL or repeated id."""
    prepare(spark)
    seed = typed_payment_lookup(read_table(spark, tables_dir, "payment_types"))
    raise_on_failure(run_checks(seed, [Check("not_null", "payment_type_id"),
                                       Check("unique", "payment_type_id")]))
    ws = Workspace(spark, "lookups", tables_dir)
    replace_table(ws, seed, "payment_lookup")
    return ws.table("payment_lookup")


def load_configured_profiles(ws: Workspace, requests: DataFrame, get: Callable[[str], str | None] = profiles.http_get,
                             **retries) -> DataFrame:
    """Replaces the table of configured players by what the profile service answers now.

    Players that it doesn't know are rows with ``found`` false. If a request keeps failing, the
    load fails and the earlier table stays."""
    replace_table(ws, profiles.fetch_profiles(requests, get, **retries), "configured_players")
    return ws.table("configured_players")


def nested_documents_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads all that the book responses hold, whatever their fields, into linked tables; returns
    every value with its place."""
    prepare(spark)
    ws = Workspace(spark, "nested_books", tables_dir)
    nested.load_documents(ws, read_table(spark, tables_dir, "book_responses"), "books")
    return ws.table("cells").select("table_name", F.col("document").alias("book_key"), "row_path", "column_name", "value")
