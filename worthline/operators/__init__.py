"""DataFrame-to-DataFrame transformations.

``visits``, ``orders`` and ``costs`` are the typed, complete logs from ``cleaning.prepare_logs``.
Duplicate visits and orders count once; each operator deduplicates only if duplicates would affect
its result, and does so within a shuffle it already needs. ``costs`` is never deduplicated. ``uid``
may be of any orderable type.
"""
