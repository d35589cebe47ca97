"""Predefined reports and jobs over a data folder, each a function of ``(spark, data_dir)``.

A data folder contains the typed logs ``visit_log``, ``order_log`` and ``cost_log``, the raw exports
``visit_export``, ``order_export`` and ``cost_export``, or both, each as ``NAME.parquet``. Every
call recomputes from those tables and writes any output to a new folder under the session's
checkpoint directory. Use ``worthline.plans`` to set the paths and reuse saved results.
"""
