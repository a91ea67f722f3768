"""Run a streaming DataFrame in processing-time micro-batches with a checkpoint.

The live jobs fire every 2 seconds. Totals are ordinary streaming aggregations
(complete or update mode), whose state is checkpointed, so a restart from the
same checkpoint resumes them and a new checkpoint folder starts from zero.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

DEFAULT_EVERY = "2 seconds"


def run_stream(df: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str, *,
               output_mode: str = "complete", every: str | None = DEFAULT_EVERY,
               available_now: bool = False, name: str | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Start ``df`` with ``sink`` as its foreachBatch function.

    ``every`` is the processing-time trigger; ``available_now`` instead processes
    what is there and stops (useful for back-fills and tests). ``state_partitions`` sets
    the number of shuffle partitions of this query, which its checkpoint then keeps.
    """
    w = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    if name:
        w = w.queryName(name)
    if available_now:
        w = w.trigger(availableNow=True)
    elif every:
        w = w.trigger(processingTime=every)
    conf = df.sparkSession.conf
    before = conf.get("spark.sql.shuffle.partitions")
    try:  # a query takes the settings that hold when it starts
        conf.set("spark.sql.shuffle.partitions", state_partitions or before)
        return w.start()
    finally:
        conf.set("spark.sql.shuffle.partitions", before)


def drain(*queries: StreamingQuery) -> None:
    """Process everything currently available, then stop; re-raise a query's failure."""
    try:
        for q in queries:
            q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()
    for q in queries:
        err = q.exception()
        if err is not None:
            raise err


def with_heartbeat(stream: DataFrame) -> DataFrame:
    """``stream`` plus a row every second in which only ``is_beat`` is set, so that every trigger finds new input.

    Without it an idle stream runs no batches, and nothing is written for idle ticks.
    """
    beats = stream.sparkSession.readStream.format("rate").option("rowsPerSecond", 1).load().select(F.lit(True).alias("is_beat"))
    return stream.withColumn("is_beat", F.lit(False)).unionByName(beats, allowMissingColumns=True)


def wait_for_input(query: StreamingQuery, poll_s: float = 0.2) -> None:
    """Return once two batches of a stream with a heartbeat have found nothing else to read; re-raise the query's failure.

    The first batch after a restart may repeat an idle one from before it, so a single idle batch says nothing.
    """
    idle = set()
    while query.isActive and len(idle) < 2:
        progress = query.lastProgress
        if progress is not None and any(s.numInputRows for s in progress.sources):
            if any(s.numInputRows for s in progress.sources if not s.description.startswith("Rate")):
                idle.clear()
            else:
                idle.add(progress.batchId)
        time.sleep(poll_s)
    error = query.exception()
    if error is not None:
        raise error


def stop_between_batches(query: StreamingQuery, patience_s: float = 60) -> None:
    """Stop a query once no batch is running, so that none is cut off; after ``patience_s`` seconds stop it anyway."""
    until = time.monotonic() + patience_s
    while query.isActive and query.status["isTriggerActive"] and time.monotonic() < until:
        time.sleep(0.01)
    query.stop()
