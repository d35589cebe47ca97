"""Lifetime value and acquisition cost models: splits, encoding, learners and explanations.

Rows have a ``uid``, a ``label`` and, once encoded, sparse ``features``. Every fitted object is a
``pyspark.ml`` transformer, so it can be chained in a ``PipelineModel`` and saved with it.
"""
