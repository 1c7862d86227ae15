"""Running retail sales over order files that arrive in a folder.

The per-date aggregation is the same transformation as the batch job
(``corvid.operators.sales.daily_sales``).  State is one row per order date and
never expires, so rows arriving late for an old date still count; with a key
this small, complete output mode (which keeps all state) is affordable and
lets the best days be re-ranked after every file.

Progress and state live in a checkpoint folder, so a stopped query restarts
where it left off without losing or double-counting a file.  Each run writes
into a new ``run=<id>`` folder under the sink folder, with one ``batchId=<n>``
folder per micro-batch.  A batch counts once Spark has marked its folder as
finished, so a crash or a timeout never damages an earlier result, and the
newest result can be found from the sink folder alone.  A batch that a restart
replays comes out the same in the new run, and one copy is read.

``run_updates_until_caught_up`` is the update-mode form: each micro-batch
emits only the rows whose totals it changed, so the output per file stays
proportional to that file rather than to everything seen so far.  This is the
mode to use when the key grows without bound, as customers do:
``latest_accounts`` then takes every customer's newest row.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid import schemas
from corvid.operators.sales import best_days, customer_accounts, daily_sales


def read_sales_stream(
    spark: SparkSession, folder: str, sep: str = ";", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Headerless order-line CSV files appearing in ``folder``, under the declared schema.

    By default each micro-batch takes every file that arrived since the last one.
    ``max_files_per_trigger`` caps that number, oldest files first: 1 makes every
    arriving file its own micro-batch, and a cap of a few hundred keeps the
    batches of a large backlog to a bounded size (``availableNow`` runs split the
    backlog into as many batches as needed).
    """
    reader = (
        spark.readStream.schema(schemas.RETAIL_SALES)
        .option("sep", sep)
        .option("header", False)
        .option("dateFormat", "yyyy-MM-dd")
    )
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(folder)


def daily_sales_updates(stream: DataFrame) -> DataFrame:
    """Running ``totalPrice`` and ``totalCount`` per order date."""
    return daily_sales(stream)


def account_updates(stream: DataFrame) -> DataFrame:
    """Running account of every customer."""
    return customer_accounts(stream)


def best_days_updates(stream: DataFrame, k: int = 8) -> DataFrame:
    """The ``k`` best dates of the running totals, recomputed after every micro-batch."""
    return best_days(daily_sales(stream), k)


def _run(
    result: DataFrame, mode: str, sink_folder: str, checkpoint: str, name: str | None, every: str | None, timeout: float | None
) -> list[str]:
    """Runs the query and returns the folders of the batches that this run finished, in order."""
    run_folder = f"{sink_folder.rstrip('/')}/run=r{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"
    finished: list[str] = []

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        folder = f"{run_folder}/batchId={batch_id}"
        batch.write.mode("overwrite").parquet(folder)
        finished.append(folder)

    writer = result.writeStream.outputMode(mode).foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    try:
        query.awaitTermination(timeout)
    finally:
        query.stop()
    return finished


def run_until_caught_up(
    result: DataFrame, sink_folder: str, checkpoint: str, name: str | None = None,
    every: str | None = None, timeout: float | None = None,
) -> str | None:
    """Processes every file present now, then stops; each micro-batch writes the complete result.

    With ``every`` (say "10 seconds") the query goes on looking for new files at that
    interval instead.  ``timeout`` stops it after so many seconds; what it had not
    finished by then is left to the next run.

    Returns the folder of the last result this run finished, or None when there is
    none, as when no new file arrived.  ``latest_result`` finds it again later.
    """
    finished = _run(result, "complete", sink_folder, checkpoint, name, every, timeout)
    return finished[-1] if finished else None


def run_updates_until_caught_up(
    result: DataFrame, sink_folder: str, checkpoint: str, name: str | None = None,
    every: str | None = None, timeout: float | None = None,
) -> int:
    """The same in update output mode: each micro-batch writes only the rows it changed.

    Batch ids continue across restarts from the checkpoint, and nothing an earlier run
    wrote is replaced.  Returns the number of batches this run finished.
    """
    return len(_run(result, "update", sink_folder, checkpoint, name, every, timeout))


def _finished_batches(spark: SparkSession, sink_folder: str) -> dict[int, str]:
    """The folder of every finished batch by its id; of a replayed batch, the newest run's.

    A run that finished batch 0 began with a new checkpoint and counts everything
    afresh, so the batches of all runs before it are left out.
    """
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{sink_folder.rstrip('/')}/run=*/batchId=*/_SUCCESS")
    files = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks)
    folders = sorted(str(file.getPath().getParent().toString()) for file in files)  # runs sort by their start
    batches: dict[int, str] = {}
    runs: dict[str, dict[int, str]] = {}
    for folder in folders:
        run, _, batch = folder.rpartition("/batchId=")
        runs.setdefault(run, {})[int(batch)] = folder
    for own in runs.values():
        batches = own if 0 in own else batches | own
    return batches


def latest_result(spark: SparkSession, sink_folder: str) -> str | None:
    """The folder of the newest complete result that any run of ``run_until_caught_up`` finished, or None."""
    batches = _finished_batches(spark, sink_folder)
    return batches[max(batches)] if batches else None


def read_updates(spark: SparkSession, sink_folder: str) -> DataFrame:
    """Every batch's rows written by ``run_updates_until_caught_up``, with ``batchId`` (long).

    A batch found under more than one run was replayed after a restart; the newest
    run that finished writing it counts, and what a crashed run left half written
    never does.  Needs at least one finished batch.
    """
    folders = _finished_batches(spark, sink_folder).values()
    updates = spark.read.option("basePath", sink_folder).parquet(*folders)
    return updates.drop("run").withColumn("batchId", F.col("batchId").cast("long"))


def latest_accounts(spark: SparkSession, sink_folder: str) -> DataFrame:
    """Every customer's newest account among the updates of ``account_updates`` that any run finished writing."""
    updates = read_updates(spark, sink_folder)
    account = F.struct(*(c for c in updates.columns if c not in ("customerId", "batchId")))
    newest = updates.groupBy("customerId").agg(F.max_by(account, "batchId").alias("account"))
    return newest.select("customerId", "account.*")
