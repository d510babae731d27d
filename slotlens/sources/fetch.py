"""Sending planned requests to the reporting endpoint and landing the answers.

Requests are spread over ``parallelism`` partitions and each partition calls
the caller's transport on Arrow batches inside ``mapInPandas``, so the number
of partitions bounds the number of concurrent connections.  The transport is
any callable from a pandas frame of requests to a frame with ``body``,
``error`` and ``fetched_at``; a transport failure is a row (``error`` set),
never a failed task, so one bad slot does not stop the others.

Spark may run a task twice, so the answers are landed to Parquet once and
every later step reads the landed copy, never the transport again.
"""

from __future__ import annotations

import datetime as dt
import http.client
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Response sequence numbers are run_no * slots + request_pos.  With this many
# slots, 64 bits hold two billion runs of four billion requests each.
REQUEST_SLOTS = 1 << 32

LANDED_SCHEMA = (
    "resp_seq bigint, run_no bigint, pid string, request_date string, "
    "fetched_at timestamp, body string, error string"
)

Transport = Callable[[pd.DataFrame], pd.DataFrame]


def request_slots(requests: DataFrame) -> int:
    """Sequence numbers that each run can have.

    Runs numbered beyond two billion (by date and time, say) get fewer than
    ``REQUEST_SLOTS``: as many as 64 bits leave for the largest run number.
    """
    last = requests.agg(
        F.max(F.greatest(F.col("run_no"), -F.col("run_no") - 1)).alias("run_no"), F.max("request_pos").alias("pos")).first()
    slots = min(REQUEST_SLOTS, 1 << (63 - (last["run_no"] or 0).bit_length()))
    if (last["pos"] or 0) >= slots:
        raise ValueError(f"run number {last['run_no']} leaves {slots} sequence numbers a run, too few for its requests")
    return slots


def fetch_responses(requests: DataFrame, transport: Transport, parallelism: int = 8, slots: int | None = None) -> DataFrame:
    """One landed-response row per request, fetched by ``transport``.

    ``requests`` carries ``run_no, request_pos, pid, request_date, payload``
    and any extra columns the transport needs.  ``slots`` is how many sequence
    numbers each run can have, by default what :func:`request_slots` finds.
    """
    slots = slots or request_slots(requests)
    numbered = requests.withColumn("resp_seq", F.col("run_no") * F.lit(slots) + F.col("request_pos"))

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            answers = transport(batch)
            yield pd.DataFrame(
                {
                    "resp_seq": batch["resp_seq"].to_numpy(),
                    "run_no": batch["run_no"].to_numpy(),
                    "pid": batch["pid"].to_numpy(),
                    "request_date": batch["request_date"].to_numpy(),
                    "fetched_at": pd.to_datetime(answers["fetched_at"].to_numpy(), utc=True),
                    "body": answers["body"].to_numpy(),
                    "error": answers["error"].to_numpy(),
                }
            )

    return numbered.repartition(parallelism, "resp_seq").mapInPandas(call, LANDED_SCHEMA)


def land(responses: DataFrame, path: str) -> DataFrame:
    """Write fetched responses once and return the landed copy."""
    responses.write.parquet(path)
    return responses.sparkSession.read.parquet(path)


def http_transport(url: str, headers: dict[str, str] | None = None, timeout: float = 30.0) -> Transport:
    """A transport that POSTs each payload as JSON to ``url``.

    Authentication is the caller's business: pass it in ``headers``.  An HTTP
    error status is an answer like any other, since its body may say why (not
    logged in, say); only a request without a whole answer is an error.
    """

    def answer_to(request: urllib.request.Request) -> str:
        try:
            answer = urllib.request.urlopen(request, timeout=timeout)
        except urllib.error.HTTPError as refused:
            answer = refused
        with answer:
            return answer.read().decode("utf-8", errors="replace")

    def send(batch: pd.DataFrame) -> pd.DataFrame:
        bodies, errors, times = [], [], []
        for payload in batch["payload"]:
            request = urllib.request.Request(
                url, data=payload.encode("utf-8"),
                headers={"Content-Type": "application/json", **(headers or {})}, method="POST",
            )
            try:
                bodies.append(answer_to(request))
                errors.append(None)
            except (http.client.HTTPException, OSError, ValueError) as exc:
                bodies.append(None)
                errors.append(str(exc))
            times.append(dt.datetime.now(dt.timezone.utc))
        return pd.DataFrame({"body": bodies, "error": errors, "fetched_at": times})

    return send

