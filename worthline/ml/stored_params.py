"""Base class and helpers for fitted transformers that keep all their state in Spark ML params."""

import json

from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def param(name: str, doc: str) -> Param:
    """Declare a parameter in a class body."""
    return Param(Params._dummy(), name, doc)


def literal(value: list | dict, data_type: str) -> Column:
    """Encode a nested list or dict as a single literal expression, regardless of its size."""
    return from_json(lit(json.dumps(value)), data_type)


class StoredTransformer(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """A transformer whose params are set by keyword and persisted as JSON by Spark ML."""

    def __init__(self, **values):
        super().__init__()
        self._set(**values)
