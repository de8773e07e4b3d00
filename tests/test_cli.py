"""The command line lists every named query and runs one into a folder."""

import subprocess
import sys

from tally.plans.catalog import named_queries
from tests.conftest import tables_dir


def test_catalog_has_the_named_queries():
    names = named_queries()
    assert {"points_table", "scd2_merge", "streaming_points_table", "ingest_match_lines"} <= set(names)
    assert "tables_dir" not in names and all(not n.startswith("_") for n in names)


def test_run_writes_the_result(spark, scratch):
    out = f"{scratch}/points"
    done = subprocess.run(
        [sys.executable, "-m", "tally", "run", "points_table", tables_dir("sf0.001"), out, "--master", "local[2]"],
        capture_output=True, text=True, timeout=600,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    assert spark.read.parquet(out).count() == spark.read.parquet(out).select("team_id").distinct().count() > 0
