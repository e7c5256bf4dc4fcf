"""Player profiles fetched from a profile service, one request per configured username."""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.sources.rest import FetchFailed

ANSWER = "player_id bigint, name string, followers bigint, status string"
# Answers of a service that knows no such player. Any other error says nothing about the player.
NOT_FOUND = {404, 410}


def http_get(url: str, timeout: float = 30.0) -> str | None:
    """The body behind ``url``; None if the service says that there is no such thing."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            return response.read().decode()
    except urllib.error.HTTPError as error:
        if error.code in NOT_FOUND:
            return None
        raise


def fetch_profiles(requests: DataFrame, get: Callable[[str], str | None] = http_get, attempts: int = 4,
                   pause: float = 1.0) -> DataFrame:
    """Fetches the profile of each ``(username, url)`` on the executors.

    A username requested more than once is fetched once. ``found`` is false, and the profile's
    columns are NULL, where the service knows no such player. A failed request is tried again,
    after ``pause`` seconds and then twice as long each time; one that fails ``attempts`` times, or
    answers with something other than a profile, ends the load with an error that names the
    player. Requests only read, so tasks that Spark repeats do no harm.
    """
    def answer(username: str, url: str) -> str | None:
        for attempt in range(attempts):
            try:
                return get(url)
            except Exception as error:
                if attempt == attempts - 1:
                    raise FetchFailed(f"profile of {username!r}: {error}") from error
                time.sleep(pause * 2 ** attempt)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bodies = [answer(username, url) for username, url in zip(batch["username"], batch["url"])]
            yield pd.DataFrame({"username": batch["username"], "body": pd.Series(bodies, dtype=object)})

    once = requests.groupBy("username").agg(F.min("url").alias("url"))
    profile = F.from_json("body", ANSWER)
    unreadable = F.raise_error(F.concat(F.lit("no profile in the answer for "), "username"))
    return (once.mapInPandas(run, "username string, body string").withColumn("profile", profile)
            .select("username", F.col("body").isNotNull().alias("found"),
                    F.when(F.col("body").isNotNull() & F.col("profile.player_id").isNull(), unreadable.cast("bigint"))
                    .otherwise(F.col("profile.player_id")).alias("player_id"),
                    "profile.name", "profile.followers", "profile.status"))
