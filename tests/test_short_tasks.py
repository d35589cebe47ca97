import gc
import time

from worthline import short_tasks

MB = 1 << 20


def test_collected_results_are_freed_from_jvm_heap_without_python_cyclic_gc(spark):
    runtime = spark._jvm.Runtime.getRuntime()

    def measure_used_heap():
        runtime.gc()
        return runtime.totalMemory() - runtime.freeMemory()

    rdd = spark.sparkContext.parallelize([20 * MB] * 2, 2).map(bytes)
    gc.disable()
    try:
        heap_limit = measure_used_heap() + 150 * MB
        for _ in range(10):
            assert len(short_tasks.collect_promptly(rdd)) == 2
        # JVM object references are released asynchronously by a background thread.
        deadline = time.monotonic() + 20
        while measure_used_heap() > heap_limit and time.monotonic() < deadline:
            time.sleep(0.5)
        assert measure_used_heap() <= heap_limit
    finally:
        gc.enable()
