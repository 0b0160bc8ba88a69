import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from martsmith import cli
from martsmith.marts import sql
from martsmith.plans.reports import REPORTS
from martsmith.plans.streams import STREAMS
from martsmith.sources.schemas import ORDERS
from martsmith.streaming.sessions import sessions_table
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    order,
)


@pytest.fixture
def run(spark, monkeypatch):
    """Return a CLI runner that uses the shared Spark session without stopping it."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    monkeypatch.setattr(spark, "stop", lambda: None)
    return lambda *args: cli.main(list(map(str, args)))


def test_list_describes_every_report_and_stream(capsys):
    cli.main(["list"])
    lines = [
        line.split()
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    ]
    assert [words[0] for words in lines] == [*REPORTS, *STREAMS]
    assert all(len(words) > 2 for words in lines)


def test_publish_supports_custom_source_locations(spark, run, tmp_path):
    (tmp_path / "shop_orders.csv").write_text(
        "order_id,customer_id,order_purchase_timestamp,order_delivered_customer_date,"
        "order_estimated_delivery_date\no1,c1,2023-01-01 10:00:00,2023-01-05 09:00:00,2023-01-07\n"
    )
    (tmp_path / "lines.csv").write_text("order_id,product_id,seller_id\no1,p1,s1\n")
    source_args = [
        "--source",
        tmp_path,
        "--location",
        f"order_items={tmp_path}/lines.csv",
    ]
    run("publish", "delivery", *source_args, "--target", tmp_path)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/delivery"), [("o1", "c1", "p1", "s1", 4, -2)]
    )


def test_report_publishes_under_its_name(spark, run, messy_dir, tmp_path):
    command = ["report", "statewise_total", "--data", messy_dir, "--target", tmp_path]
    run(*command)
    published_df = spark.read.parquet(f"{tmp_path}/statewise_total")
    assert_matches_sql(published_df, sql.STATEWISE_TOTAL, messy_dir)
    with pytest.raises(ValueError, match="takes no cutoff"):
        run(*command, "--cutoff", "2024-01-01")


def test_stream_processes_available_files_and_stops(spark, run, tmp_path):
    inbox = tmp_path / ORDERS.name
    inbox.mkdir()
    pq.write_table(
        create_arrow_table(ORDERS, [order("o1", bought="2024-01-01")]),
        inbox / "new.parquet",
    )
    run(
        "stream",
        "checkout_sessions",
        "--inbox",
        tmp_path,
        "--out-dir",
        tmp_path / "out",
    )
    assert sessions_table(spark, f"{tmp_path}/out").read().count() == 1


def test_failure_is_logged_and_exits_nonzero(tmp_path):
    log_file = tmp_path / "job.log"
    command = [sys.executable, "-m", "martsmith", "--log-file", log_file, "publish"]
    command += ["--source", tmp_path, "--target", tmp_path]
    proc = subprocess.run(
        command, cwd=Path(__file__).parents[1], capture_output=True, timeout=300
    )
    assert proc.returncode != 0
    assert "could not publish statewisecustomer" in log_file.read_text()
