"""Stored tables outlive the process that wrote them: later processes add to them."""

import subprocess
import sys
import tempfile
import textwrap
from pathlib import Path

STEP = """
import sys
from fareline.session import build_session
from fareline.operators.materialize import append_table, merge_upsert, replace_table
from fareline.tables import Workspace
warehouse, day, key = sys.argv[1:]
spark = build_session("local[2]", "step", 2, extra={"spark.sql.warehouse.dir": warehouse})
ws = Workspace(spark, "steps", "/made/up/input")
rows = spark.sql(f"SELECT {key} AS key, '{day}' AS note, DATE'{day}' AS day")
append_table(ws, rows, "raw", partition_by=["day"])
merge_upsert(ws, rows, "merged", ["key"], partition_col="day")
print("ROWS", ws.table("raw").count(), ws.table("merged").count())
"""


def _step(warehouse: str, day: str, key: int) -> str:
    done = subprocess.run([sys.executable, "-c", textwrap.dedent(STEP), warehouse, day, str(key)],
                          cwd=Path(__file__).resolve().parents[1], capture_output=True, text=True, check=True)
    return done.stdout.strip().splitlines()[-1]


def test_second_process_adds_to_the_tables_of_the_first():
    warehouse = tempfile.mkdtemp(prefix="fareline-processes-")
    assert _step(warehouse, "2023-03-01", 1) == "ROWS 1 1"
    assert _step(warehouse, "2023-04-01", 2) == "ROWS 2 2"
    assert _step(warehouse, "2023-04-01", 2) == "ROWS 3 2"
