"""Measure batch duration and the CPU and memory usage of executor hosts."""

import math
import socket
import time
from collections.abc import Iterator
from datetime import datetime, timezone
from pathlib import Path
from statistics import fmean
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Row, SparkSession

_MAX_SAMPLE_AGE_SECONDS = 1.5


def _read_host_counters(spark: SparkSession) -> dict[str, Row]:
    """Read kernel counters from the hosts reached by running one small task per core. Non-Linux hosts are skipped."""

    def read_counters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Drain the iterator: Spark only reuses a Python worker that has consumed all its input.
        list(batches)
        try:
            cpu_stat = Path("/proc/stat").read_text()
            meminfo = Path("/proc/meminfo").read_text()
        except OSError:
            return
        user, nice, system, idle, iowait, *irq_and_steal = map(
            int, cpu_stat.split()[1:9]
        )
        memory_kib = {
            name: int(value) for name, value, *_ in map(str.split, meminfo.splitlines())
        }
        counters = {
            "host": socket.gethostname(),
            "busy_ticks": user + nice + system + sum(irq_and_steal),
            "idle_ticks": idle + iowait,
            "memory_bytes": 1024
            * (memory_kib["MemTotal:"] - memory_kib["MemAvailable:"]),
        }
        yield pa.RecordBatch.from_pylist([counters])

    cores = spark.sparkContext.defaultParallelism
    schema = "host string, busy_ticks bigint, idle_ticks bigint, memory_bytes bigint"
    return {
        row.host: row
        for row in spark.range(cores, numPartitions=cores)
        .mapInArrow(read_counters, schema)
        .collect()
    }


class BatchMeasurement(NamedTuple):
    """A batch's end time (UTC), duration (seconds), CPU percent across hosts and mean host memory at the end (MiB)."""

    timestamp: str
    processing_time: float
    cpu_usage: float | None
    memory_mb: float | None


class ResourceMeter:
    """Measures consecutive batches, each from :meth:`start` to :meth:`stop`."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._hosts: dict[str, Row] = {}
        self._hosts_read_at = self._started = -math.inf

    def start(self) -> None:
        """Start measuring a batch, reusing the previous batch's final counters if they are recent enough."""
        if time.monotonic() - self._hosts_read_at > _MAX_SAMPLE_AGE_SECONDS:
            self._read_hosts()
        self._started = time.monotonic()

    def stop(self) -> BatchMeasurement:
        """Stop measuring and return the batch's metrics. Metrics that no host reported are ``None``."""
        seconds = time.monotonic() - self._started
        ended_at = (
            datetime.now(timezone.utc)
            .replace(tzinfo=None)
            .isoformat(timespec="microseconds")
        )
        before, after = self._hosts, self._read_hosts()
        busy, idle = (
            sum(
                after[host][counter] - before[host][counter]
                for host in before.keys() & after.keys()
            )
            for counter in ("busy_ticks", "idle_ticks")
        )
        cpu_percent = 100 * busy / (busy + idle) if busy + idle > 0 else None
        memory_mb = (
            fmean(host.memory_bytes for host in after.values()) / 2**20
            if after
            else None
        )
        return BatchMeasurement(ended_at, seconds, cpu_percent, memory_mb)

    def _read_hosts(self) -> dict[str, Row]:
        self._hosts, self._hosts_read_at = (
            _read_host_counters(self._spark),
            time.monotonic(),
        )
        return self._hosts
