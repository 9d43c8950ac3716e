"""Streaming jobs: results over several batches and a restart equal a batch aggregate."""

import glob
import os
import subprocess
import sys
import tempfile

import duckdb
import pandas as pd
import pytest

from cartwheel.streaming.customer_totals import RETAIL_STREAM_CUSTOMER_TOTALS_SQL, TOTALS_SCHEMA, run_customer_totals
from cartwheel.streaming.rating_stats import MOVIE_RATING_STATS_STREAM_SQL, STATS_SCHEMA, run_rating_stats
from cartwheel.streaming.upsert import completed_versions, current_buckets, latest, upsert_batch
from tests.compare import assert_same, data_root


def _split(table: str, folder: str, parts: int) -> pd.DataFrame:
    df = pd.read_parquet(os.path.join(data_root("sf0.01"), f"{table}.parquet"))
    chunks = [df.iloc[i::parts] for i in range(parts)]
    for i, c in enumerate(chunks):
        c.to_parquet(os.path.join(folder, f"part-{i}.parquet"), index=False)
    return df


def _view(con, name, folder):
    con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{folder}/*.parquet')")


def test_rating_stats_survive_restart_and_late_copies(spark):
    folder = tempfile.mkdtemp(prefix="ratings-stream-")
    df = _split("ratings", folder, 2)
    run_rating_stats(spark, folder)
    # A later file repeats some rows and carries old timestamps: copies and late rows both count.
    df.head(200).to_parquet(os.path.join(folder, "part-9.parquet"), index=False)
    table = run_rating_stats(spark, folder)
    con = duckdb.connect()
    _view(con, "ratings", folder)
    got = latest(spark, table, STATS_SCHEMA).selectExpr("movieId", "n_ratings", "rating_sum / n_ratings AS mean_rating", "last_rated")
    assert_same(got, con, MOVIE_RATING_STATS_STREAM_SQL)


def test_customer_totals_count_copies_once_across_batches(spark):
    folder = tempfile.mkdtemp(prefix="lines-stream-")
    df = _split("retail_lines", folder, 3)
    run_customer_totals(spark, folder)
    # Copies of earlier lines arriving in a new batch must not change the totals.
    df.sample(n=300, random_state=1).to_parquet(os.path.join(folder, "part-9.parquet"), index=False)
    totals = run_customer_totals(spark, folder)
    con = duckdb.connect()
    _view(con, "retail_lines", folder)
    assert_same(latest(spark, totals, TOTALS_SCHEMA), con, RETAIL_STREAM_CUSTOMER_TOTALS_SQL)


def test_a_batch_rewrites_only_the_buckets_it_touches(spark, tmp_path):
    table, schema = str(tmp_path / "table"), "id long, n long"
    rows = lambda pairs: spark.createDataFrame(pairs, schema)
    upsert_batch(rows([(i, 1) for i in range(300)]), 0, table, ["id"])
    before = current_buckets(spark, table)
    upsert_batch(rows([(7, 2)]), 1, table, ["id"])
    after = current_buckets(spark, table)
    assert len(before) > 1 and sum(before[b] != after[b] for b in before) == 1
    upsert_batch(rows([(8, 3)]), 1, table, ["id"])  # a replayed batch changes nothing
    upsert_batch(rows([]), 2, table, ["id"])
    assert sorted(tuple(r) for r in latest(spark, table, schema).collect()) == [(i, 2 if i == 7 else 1) for i in range(300)]


@pytest.mark.parametrize("name", ["ratings", "retail_lines"])
def test_small_files_share_a_batch_without_stream_state(spark, name):
    folder = tempfile.mkdtemp(prefix="small-files-")
    _split(name, folder, 6)
    run = {"ratings": run_rating_stats, "retail_lines": run_customer_totals}[name]
    table = run(spark, folder)
    assert len(completed_versions(spark, table)) == 1
    checkpoint = {"ratings": f"{os.path.dirname(table)}/checkpoint", "retail_lines": f"{os.path.dirname(os.path.dirname(table))}/checkpoint"}[name]
    assert os.path.isdir(f"{checkpoint}/offsets") and not os.path.exists(f"{checkpoint}/state")


RESUME = """
import sys
from pyspark.sql import SparkSession
from cartwheel.streaming import customer_totals, rating_stats
job, source, shared = sys.argv[1:]
spark = (SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "4")
         .config("spark.sql.session.timeZone", "UTC").config("spark.checkpoint.dir", shared).getOrCreate())
run = {"ratings": rating_stats.run_rating_stats, "retail_lines": customer_totals.run_customer_totals}[job]
print("TABLE", run(spark, source, 1))
"""


@pytest.mark.parametrize("name", ["ratings", "retail_lines"])
def test_new_application_resumes_after_a_crash(spark, name):
    folder, shared = tempfile.mkdtemp(prefix="crash-source-"), tempfile.mkdtemp(prefix="crash-shared-")
    _split(name, folder, 2)

    def application() -> str:
        run = subprocess.run([sys.executable, "-c", RESUME, name, folder, shared], capture_output=True, text=True, timeout=200)
        assert run.returncode == 0, run.stderr[-2000:]
        return run.stdout.split("TABLE ")[1].strip()

    table = application()
    # The crash came between writing the last snapshot and committing its batch, and left a half-written folder.
    for commit in (f for f in glob.glob(f"{shared}/streams/*/*/checkpoint/commits/*1") + glob.glob(f"{shared}/streams/*/*/checkpoint/commits/.*1.crc")):
        os.remove(commit)
    os.makedirs(f"{table}/v000000000002-broken00")
    extra = pd.read_parquet(os.path.join(folder, "part-0.parquet")).head(150)
    extra.to_parquet(os.path.join(folder, "part-9.parquet"), index=False)
    assert application() == table
    con = duckdb.connect()
    _view(con, name, folder)
    if name == "ratings":
        got = latest(spark, table, STATS_SCHEMA).selectExpr("movieId", "n_ratings", "rating_sum / n_ratings AS mean_rating", "last_rated")
        assert_same(got, con, MOVIE_RATING_STATS_STREAM_SQL)
    else:
        assert_same(latest(spark, table, TOTALS_SCHEMA), con, RETAIL_STREAM_CUSTOMER_TOTALS_SQL)
