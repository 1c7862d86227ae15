"""The retail stream on hand-made files: late rows, restarts, update mode, and equality with batch."""

from __future__ import annotations

import os
import sys
import tempfile
import threading
import time

from corvid.operators.sales import best_days, customer_accounts, daily_sales
from corvid.schemas import RETAIL_SALES
from corvid.streaming import (
    account_updates,
    best_days_updates,
    daily_sales_updates,
    latest_accounts,
    latest_result,
    read_sales_stream,
    read_updates,
    run_until_caught_up,
    run_updates_until_caught_up,
)


def _line(order, date, price, count):
    return f"{order};{date};C1;Nordland;Vik;P1;Tech;Phones;{price};{count};{date};First;x.csv\n"


FILES = [
    [_line("O1", "2021-01-01", "2.5", "2"), _line("O2", "2021-01-02", "1.0", "3")],
    [_line("O3", "2021-01-02", "", "1"), _line("O4", "2021-01-03", "4.0", "-1")],
    # A late row for the first date, and a row whose product count is missing.
    [_line("O5", "2021-01-01", "10.0", "1"), _line("O6", "2021-01-04", "3.0", "")],
]


def _arrive(folder: str, i: int) -> None:
    os.makedirs(folder, exist_ok=True)
    tmp = os.path.join(folder, f".part-{i}.tmp")
    with open(tmp, "w", encoding="utf-8") as f:
        f.writelines(FILES[i])
    os.replace(tmp, os.path.join(folder, f"sales_{i:02d}.csv"))
    time.sleep(0.05)


def _one_file_per_batch(spark, folder):
    return read_sales_stream(spark, folder, max_files_per_trigger=1)


def _batch(spark, folder):
    return spark.read.schema(RETAIL_SALES).option("sep", ";").csv(folder)


def test_running_totals_survive_restart_and_equal_batch(spark):
    root = tempfile.mkdtemp(prefix="corvid-stream-")
    landing, ckpt, sink = f"{root}/in", f"{root}/ckpt", f"{root}/out"
    _arrive(landing, 0)
    _arrive(landing, 1)
    first = run_until_caught_up(daily_sales_updates(_one_file_per_batch(spark, landing)), sink, ckpt)
    _arrive(landing, 2)
    second = run_until_caught_up(daily_sales_updates(_one_file_per_batch(spark, landing)), sink, ckpt)
    assert first and second and first != second
    assert run_until_caught_up(daily_sales_updates(_one_file_per_batch(spark, landing)), sink, ckpt) is None
    got = sorted(tuple(r) for r in spark.read.parquet(second).select("orderDate", "totalPrice", "totalCount").collect())
    want = sorted(tuple(r) for r in daily_sales(_batch(spark, landing)).collect())
    assert got == want
    by_date = {str(r[0]): (r[1], r[2]) for r in got}
    assert by_date["2021-01-01"] == (15.0, 3)
    assert by_date["2021-01-04"] == (None, None)


def test_best_days_stream_equals_batch(spark):
    root = tempfile.mkdtemp(prefix="corvid-stream-")
    landing, ckpt, sink = f"{root}/in", f"{root}/ckpt", f"{root}/out"
    latest = None
    for i in range(len(FILES)):
        _arrive(landing, i)
        latest = run_until_caught_up(best_days_updates(_one_file_per_batch(spark, landing), 2), sink, ckpt) or latest
    got = [tuple(r) for r in spark.read.parquet(latest).orderBy("totalPrice", ascending=False).collect()]
    want = [tuple(r) for r in best_days(daily_sales(_batch(spark, landing)), 2).collect()]
    assert got == want


def test_update_mode_emits_the_changed_dates_of_each_file_with_running_totals(spark):
    root = tempfile.mkdtemp(prefix="corvid-stream-")
    landing, ckpt, sink = f"{root}/in", f"{root}/ckpt", f"{root}/out"
    _arrive(landing, 0)
    _arrive(landing, 1)
    assert run_updates_until_caught_up(daily_sales_updates(_one_file_per_batch(spark, landing)), sink, ckpt) == 2
    _arrive(landing, 2)
    assert run_updates_until_caught_up(daily_sales_updates(_one_file_per_batch(spark, landing)), sink, ckpt) == 1
    assert run_updates_until_caught_up(daily_sales_updates(_one_file_per_batch(spark, landing)), sink, ckpt) == 0
    got = sorted(
        (r.batchId, str(r.orderDate), r.totalPrice, r.totalCount)
        for r in read_updates(spark, sink).select("batchId", "orderDate", "totalPrice", "totalCount").collect()
    )
    assert got == [
        (0, "2021-01-01", 5.0, 2),
        (0, "2021-01-02", 3.0, 3),
        (1, "2021-01-02", 3.0, 4),   # the missing price adds nothing, the count still adds
        (1, "2021-01-03", -4.0, -1),
        (2, "2021-01-01", 15.0, 3),  # the late row updates an old date
        (2, "2021-01-04", None, None),
    ]


def test_by_default_a_backlog_of_files_is_one_batch(spark):
    root = tempfile.mkdtemp(prefix="corvid-stream-")
    landing, ckpt, sink = f"{root}/in", f"{root}/ckpt", f"{root}/out"
    for i in range(len(FILES)):
        _arrive(landing, i)
    assert run_updates_until_caught_up(daily_sales_updates(read_sales_stream(spark, landing)), sink, ckpt) == 1
    got = sorted(tuple(r) for r in read_updates(spark, sink).select("orderDate", "totalPrice", "totalCount").collect())
    assert got == sorted(tuple(r) for r in daily_sales(_batch(spark, landing)).collect())


def test_a_batch_replayed_by_a_later_run_is_read_once(spark):
    root = tempfile.mkdtemp(prefix="corvid-stream-")
    landing, sink = f"{root}/in", f"{root}/out"
    for i in range(2):
        _arrive(landing, i)
    # Two runs from separate checkpoints write the same batches, as a replay after a crash would.
    for ckpt in (f"{root}/ckpt-a", f"{root}/ckpt-b"):
        assert run_updates_until_caught_up(daily_sales_updates(_one_file_per_batch(spark, landing)), sink, ckpt) == 2
    got = sorted((r.batchId, str(r.orderDate)) for r in read_updates(spark, sink).collect())
    assert got == [(0, "2021-01-01"), (0, "2021-01-02"), (1, "2021-01-02"), (1, "2021-01-03")]


def test_half_written_batch_of_a_crashed_run_is_ignored(spark, tmp_path):
    # rows made up for the test: the crashed run left one of three rows and no completion mark
    for run, n in (("r1", 1), ("r2", 3)):
        spark.range(n).coalesce(1).write.parquet(str(tmp_path / f"run={run}" / "batchId=0"))
    (tmp_path / "run=r1" / "batchId=0" / "_SUCCESS").unlink()
    assert read_updates(spark, str(tmp_path)).count() == 3
    spark.range(2).coalesce(1).write.parquet(str(tmp_path / "run=r3" / "batchId=0"))
    (tmp_path / "run=r3" / "batchId=0" / "_SUCCESS").unlink()
    assert read_updates(spark, str(tmp_path)).count() == 3


def test_latest_complete_result_is_found_from_the_folder_alone(spark, tmp_path):
    landing, ckpt, sink = f"{tmp_path}/in", f"{tmp_path}/ckpt", f"{tmp_path}/out"
    assert latest_result(spark, sink) is None
    for i in range(2):
        _arrive(landing, i)
        written = run_until_caught_up(daily_sales_updates(read_sales_stream(spark, landing)), sink, ckpt)
    assert latest_result(spark, sink).endswith(written)
    # made up for the test: a later run that crashed while writing its batch
    spark.range(1).write.parquet(f"{sink}/run=r9/batchId=2")
    os.remove(f"{sink}/run=r9/batchId=2/_SUCCESS")
    assert latest_result(spark, sink).endswith(written)


def test_files_that_arrive_while_the_stream_runs_count(spark, tmp_path):
    landing, ckpt, sink = f"{tmp_path}/in", f"{tmp_path}/ckpt", f"{tmp_path}/out"
    _arrive(landing, 0)
    later = threading.Timer(4, _arrive, (landing, 1))
    later.start()
    stream = daily_sales_updates(read_sales_stream(spark, landing))
    written = run_until_caught_up(stream, sink, ckpt, every="1 second", timeout=15)
    later.join()
    got = sorted(tuple(r) for r in spark.read.parquet(written).collect())
    assert got == sorted(tuple(r) for r in daily_sales(_batch(spark, landing)).collect())
    assert not spark.streams.active


def test_a_run_with_a_new_checkpoint_has_the_latest_result(spark, tmp_path):
    landing, sink = f"{tmp_path}/in", f"{tmp_path}/out"
    for i in range(2):
        _arrive(landing, i)
    run_until_caught_up(daily_sales_updates(_one_file_per_batch(spark, landing)), sink, f"{tmp_path}/first")
    _arrive(landing, 2)
    written = run_until_caught_up(daily_sales_updates(read_sales_stream(spark, landing)), sink, f"{tmp_path}/second")
    assert written.endswith("batchId=0") and latest_result(spark, sink).endswith(written)


def test_accounts_survive_stops_crashes_and_a_new_checkpoint(spark, tmp_path, monkeypatch):
    landing, sink = f"{tmp_path}/in", f"{tmp_path}/out"
    # order lines made up for the test: accounts seen in one file or in several, one with a trailing space
    files = [
        [_line("O", f"2021-01-0{i + 1}", "2.5" if c != "C4" else "", "2").replace("C1", c, 1) for c in accounts]
        for i, accounts in enumerate((["C1", "C2", "C2"], ["C1 ", "C3"], ["C2", "C3", "C4"]))
    ]
    monkeypatch.setattr(sys.modules[__name__], "FILES", files)

    def run(checkpoint: str) -> int:
        return run_updates_until_caught_up(account_updates(_one_file_per_batch(spark, landing)), sink, f"{tmp_path}/{checkpoint}")

    def check() -> None:
        batch = customer_accounts(spark.read.schema(RETAIL_SALES).option("sep", ";").option("ignoreTrailingWhiteSpace", False).csv(landing))
        assert latest_accounts(spark, sink).columns == batch.columns
        assert sorted(map(tuple, latest_accounts(spark, sink).collect())) == sorted(map(tuple, batch.collect()))

    _arrive(landing, 0)
    assert run("first") == 1
    check()
    _arrive(landing, 1)
    assert run("first") == 1
    check()
    # the last commit is undone, as if the run had crashed before it: its batch is replayed
    os.remove(f"{tmp_path}/first/commits/1")
    os.remove(f"{tmp_path}/first/commits/.1.crc")
    _arrive(landing, 2)
    assert run("first") == 2
    check()
    # a crashed run's half-written batch
    spark.range(3).selectExpr("'C1' AS customerId", "id AS lines").write.parquet(f"{sink}/run=r9/batchId=3")
    os.remove(f"{sink}/run=r9/batchId=3/_SUCCESS")
    check()
    assert run("second") == 3
    check()
