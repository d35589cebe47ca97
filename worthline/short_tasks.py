"""Reduce per-task overhead for jobs that run thousands of Python tasks sequentially."""

import ctypes
import functools
import gc
import socket
import sys
from contextlib import suppress

from pyspark import RDD, SparkContext
from pyspark.util import _load_from_socket

# A worker's socket to its executor is among the first file descriptors it opens.
FIRST_DESCRIPTORS = range(3, 12)
LOW_LATENCY_SOCKET_OPTIONS = [
    name for name in ("TCP_NODELAY", "TCP_QUICKACK") if hasattr(socket, name)
]
# JVM classes that PySpark looks up whenever it submits an RDD job.
JOB_CLASSES = ("PythonRDD", "PythonUtils", "SimplePythonFunction")
SHUFFLE_CLASSES = ("PairwiseRDD", "PythonPartitioner")
# glibc ``mallopt`` options: the freed bytes a worker may retain, and the largest heap allocation.
M_TRIM_THRESHOLD, M_MMAP_THRESHOLD = -1, -3
MALLOC_THRESHOLDS = {M_TRIM_THRESHOLD: 128 << 20, M_MMAP_THRESHOLD: 32 << 20}

_freeze_gc_once = functools.cache(lambda n_modules: gc.freeze())


def _spare_loaded_modules() -> None:
    """Exclude loaded modules from GC scans, refreezing if other tasks have since imported more."""
    _freeze_gc_once(len(sys.modules))


@functools.cache
def _set_malloc_thresholds() -> None:
    """Retain freed memory instead of returning it to the OS, to avoid page faults on each block."""
    if sys.platform == "linux" and (
        mallopt := getattr(ctypes.CDLL(None), "mallopt", None)
    ):
        for option, n_bytes in MALLOC_THRESHOLDS.items():
            mallopt(option, n_bytes)


def cache_jvm_classes(sc: SparkContext) -> None:
    """Cache JVM class lookups to avoid repeated Py4J classpath searches. Call before the jobs."""
    for name in JOB_CLASSES + SHUFFLE_CLASSES:
        setattr(sc._jvm, name, getattr(sc._jvm, name))


def collect_promptly(rows: RDD) -> list:
    """Collect an RDD with less overhead than ``rows.collect()``, skipping pending checkpoints.

    Before every job, ``collect`` runs closure cleaning, which parses two of Spark's largest
    classes. Spark's ``collectAsync``, which PySpark does not expose, needs only one small class.
    """
    jvm = rows.context._jvm
    future = rows._jrdd.collectAsync()
    results = future.get()
    batches = jvm.PythonUtils.toSeq(results)
    batch_iter = batches.iterator()
    sock_info = jvm.PythonRDD.serveIterator(batch_iter, "collect")
    try:
        return list(_load_from_socket(sock_info, rows._jrdd_deserializer))
    finally:
        # Py4J objects form reference cycles with their cached methods. Unless detached, they keep
        # the results in the JVM until Python's next cyclic GC, which may be many jobs later.
        for java_obj in (future, results, batches, batch_iter):
            rows.context._gateway.detach(java_obj)


def shorten_delays() -> None:
    """Reduce task latency without affecting results. Call this at the start of a task.

    Unless the session sets ``spark.python.unix.domain.socket.enabled``, a worker connects to its
    executor over TCP, where Nagle's algorithm and delayed ACKs stall short messages for 40 ms.
    Spark also runs garbage collection after every task, rescanning all loaded modules. Each delay
    is longer than a pass over a block of cached rows.
    """
    _spare_loaded_modules()
    _set_malloc_thresholds()
    for fd in FIRST_DESCRIPTORS:
        with suppress(OSError):
            sock = socket.socket(fileno=fd)
            try:
                for option in LOW_LATENCY_SOCKET_OPTIONS:
                    sock.setsockopt(socket.IPPROTO_TCP, getattr(socket, option), 1)
            finally:
                sock.detach()
