"""Fetched profiles: retries, unknown players, and requests that keep failing."""

import pytest
from pyspark.errors import PySparkException

from fareline.jobs.loaders import load_configured_profiles
from fareline.tables import Workspace


def test_profiles_are_fetched_or_reported(spark, tmp_path):
    ws = Workspace(spark, "profiles", root=str(tmp_path / "players"))
    requests = spark.createDataFrame([("Ann", "1"), ("Ann", "1"), ("ann ", "2"), ("bob", "gone")], "username string, url string")

    def service(failures: int):
        # Made up: each address fails this often before it answers.
        left = {}

        def get(url: str):
            left[url] = left.get(url, failures) - 1
            if left[url] >= 0:
                raise TimeoutError("made-up failure")
            return None if url == "gone" else f'{{"player_id": {url}, "name": "Åse", "country": "x"}}'
        return get

    want = [("Ann", True, 1, "Åse", None, None), ("ann ", True, 2, "Åse", None, None), ("bob", False, None, None, None, None)]
    for _ in range(2):
        assert sorted(map(tuple, load_configured_profiles(ws, requests, service(2), attempts=3, pause=0.0).collect())) == want
    with pytest.raises(PySparkException, match="made-up failure"):
        load_configured_profiles(ws, requests, service(3), attempts=3, pause=0.0)
    with pytest.raises(PySparkException, match="no profile in the answer"):
        load_configured_profiles(ws, requests, lambda url: "<html>", attempts=1)
    assert sorted(map(tuple, ws.table("configured_players").collect())) == want
