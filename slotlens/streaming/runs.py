"""Run statuses kept current from a stream of landed responses.

Each micro-batch logs the outcome label of its responses by range of runs.  It then
counts the runs it touched anew from the log, every ``resp_seq`` once, so replays
need no state, and reads only the ranges that hold these runs.  The current state
of a run is its latest version.  A login alert is part of that state, so an alert
raised for a run that later receives another outcome is withdrawn by the newer version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slotlens.sources import responses as RS
from slotlens.streaming import outputs as O
from slotlens.streaming.ingest import read_landing

FAILED_PREFIX = "失败: "
SUCCEEDED = "成功"

STATE_SCHEMA = (
    "run_no bigint, responses bigint, n_ok bigint, n_empty bigint, n_not_logged_in bigint, "
    "n_malformed bigint, n_transport_error bigint, first_error string, login_alert boolean"
)


LABEL_SCHEMA = "resp_seq bigint, run_no bigint, outcome string, error string, runs bigint"
# Runs that are logged together.
RUN_RANGE = 1000


def run_states(labelled: DataFrame) -> DataFrame:
    """Per-run outcome counts of distinct labelled responses."""
    counts = labelled.groupBy("run_no").agg(
        F.count(F.lit(1)).alias("responses"),
        *[F.count_if(F.col("outcome") == F.lit(o)).alias(f"n_{o}") for o in RS.OUTCOMES],
        F.min(F.when(F.col("outcome") == RS.TRANSPORT_ERROR, F.struct("resp_seq", "error"))).alias("_err"),
    )
    return counts.select(
        "run_no",
        "responses",
        *[f"n_{o}" for o in RS.OUTCOMES],
        F.col("_err.error").alias("first_error"),
        (F.col("n_not_logged_in") == F.col("responses")).alias("login_alert"),
    )


def start_run_status(spark: SparkSession, landing: str, root: str, checkpoint: str,
                     files_per_batch: int | None = None, compact_every: int = 50) -> StreamingQuery:
    """Run the status stream over everything landed so far, then stop."""
    log, states = f"{root.rstrip('/')}/labels", f"{root.rstrip('/')}/states"

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % compact_every == 0:
            O.compact(spark, log, LABEL_SCHEMA, lambda x: x.dropDuplicates(["resp_seq"]), ("runs",))
            O.compact(spark, states, STATE_SCHEMA, lambda x: O.latest_by_key(x, x, ["run_no"]))
        labels = RS.parse_bodies(batch).select(
            "resp_seq", "run_no", "outcome", "error", F.floor(F.col("run_no") / RUN_RANGE).alias("runs"))
        O.write_batch(labels, log, batch_id, partition_by=("runs",))
        logged = O.read_batches(spark, log, LABEL_SCHEMA)
        touched = logged.filter(F.col(O.BATCH_COLUMN) == batch_id).select("runs", "run_no").distinct()
        ranges = [r.runs for r in touched.select("runs").distinct().collect()]
        again = logged.filter(F.col("runs").isin(ranges)).join(touched, ["runs", "run_no"], "left_semi")
        O.write_batch(run_states(again.dropDuplicates(["resp_seq"])), states, batch_id)

    return (
        read_landing(spark, landing, files_per_batch).writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def current_states(spark: SparkSession, root: str) -> DataFrame:
    rows = O.read_batches(spark, f"{root.rstrip('/')}/states", STATE_SCHEMA)
    return O.latest_by_key(rows, rows, ["run_no"])


def run_status(spark: SparkSession, runs: DataFrame, root: str) -> DataFrame:
    """Every fetch run with its current status and outcome counts."""
    states = current_states(spark, root)
    joined = runs.join(states, "run_no", "left")
    status = F.when(F.col("first_error").isNotNull(), F.concat(F.lit(FAILED_PREFIX), "first_error")).otherwise(
        F.lit(SUCCEEDED)
    )
    return joined.select(
        "run_no", "account_id", F.col("started_at").alias("execution_time"), status.alias("status"),
        *[F.coalesce(F.col(f"n_{o}"), F.lit(0)).cast("bigint").alias(f"n_{o}") for o in RS.OUTCOMES],
    )


def login_alerts(spark: SparkSession, runs: DataFrame, root: str) -> DataFrame:
    """Runs whose responses so far all report an expired login."""
    states = current_states(spark, root).filter(F.col("login_alert"))
    return runs.join(states, "run_no").select(
        "run_no", "account_id", "started_at", "trigger", F.col("responses").cast("bigint")
    )
