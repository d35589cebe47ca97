"""A fitted ensemble of regression trees, and a transformer that scores rows with it."""

import functools
import json
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.ml.param.shared import HasPredictionCol
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.ml.wrapper import JavaTransformer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from worthline.ml.arrow_arrays import to_arrow_array
from worthline.ml.binning import NO_SPLIT
from worthline.ml.entries import SparseBatch
from worthline.ml.sparse import SPARSE_ROW_SCHEMA
from worthline.ml.tree_scores import TreeScorer
from worthline.shipping import ship_package
from worthline.sources.storage import is_write_complete, temporary_folder, write_file
from worthline.sources.tables import read_small_table, write_small_table

SCORE_COLUMN = "_boosted_score"
# Limits memory use: MLlib keeps several objects per node, on the driver and again in every task.
MAX_LEAVES_IN_JVM = 2048


class Trees(NamedTuple):
    """Trees of equal depth, one per array row, whose leaf values sum to the prediction.

    Node ``i`` has children ``2i + 1`` and ``2i + 2``, and a row goes right if its slot value
    exceeds the threshold. A node without a split has an infinite threshold and sends all rows left.
    A leaf's value is the mean residual of its training rows times its tree's learning rate.
    """

    rates: np.ndarray
    slots: np.ndarray
    thresholds: np.ndarray
    leaf_values: np.ndarray
    leaf_counts: np.ndarray

    def scorer(self) -> TreeScorer:
        """Build the scorer that tasks use for batch prediction."""
        return TreeScorer.of(self.slots, self.thresholds, self.leaf_values)

    def mean_train_prediction(self) -> float:
        """Return the mean prediction over the training rows."""
        return float(np.average(self.leaf_values, 1, self.leaf_counts).sum())

    def split_gains(self) -> np.ndarray:
        """Return how much each node's split reduces its tree's squared error."""
        counts, values = self.nodes()
        n_left, n_right = counts[:, 1::2], counts[:, 2::2]
        mean_diff = (values[:, 1::2] - values[:, 2::2]) / self.rates[:, None]
        return mean_diff**2 * n_left * n_right / np.maximum(n_left + n_right, 1)

    def nodes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's training row count and weighted mean leaf value, with leaves last."""
        counts = [self.leaf_counts]
        values = [self.leaf_values]
        while counts[0].shape[1] > 1:
            left = values[0][:, ::2]
            right = values[0][:, 1::2]
            n_right = counts[0][:, 1::2]
            counts.insert(0, counts[0][:, ::2] + n_right)
            values.insert(0, left + (right - left) * n_right / np.maximum(counts[0], 1))
        return np.hstack(counts), np.hstack(values)


class TreeEnsemble(Transformer, HasPredictionCol, MLReadable, MLWritable):
    """A boosted tree model that scores encoded rows and is persisted as a table of trees.

    Small ensembles score ``feature_vector`` in the JVM. Large ones are kept as NumPy arrays and
    score the sparse ``features`` column in batches.
    """

    def __init__(self, trees: Trees):
        super().__init__()
        self._trees = trees
        # Copies of the transformer share this cache, so the trees are loaded into the JVM once.
        self._scorer = functools.cache(functools.partial(_build_jvm_scorer, trees))
        self._batch_scorer = functools.cache(functools.partial(_batch_scorer, trees))

    @classmethod
    def constant(cls, value: float) -> "TreeEnsemble":
        """Create a model that predicts ``value`` for every row."""
        fields = [1.0], [[NO_SPLIT]], [[np.inf]], [[value, 0.0]], [[1.0, 0.0]]
        return cls(Trees(*map(np.array, fields)))

    def trees(self) -> Trees:
        """Return the fitted trees."""
        return self._trees

    def export(self, spark: SparkSession, path: str) -> None:
        """Write the trees to a new directory that MLlib's ``GBTRegressionModel.load`` can read."""
        _export(self._trees, spark, path)

    def _transform(self, rows: DataFrame) -> DataFrame:
        is_sparse = dict(rows.dtypes).get("features") == SPARSE_ROW_SCHEMA
        if is_sparse and self._trees.leaf_values.size > MAX_LEAVES_IN_JVM:
            prediction = self._batch_scorer(rows.sparkSession)("features")
            return rows.withColumn(self.getPredictionCol(), prediction)
        scored = self._scorer(rows.sparkSession).transform(rows)
        return scored.withColumn(self.getPredictionCol(), scored[SCORE_COLUMN]).drop(
            SCORE_COLUMN
        )

    def write(self) -> DefaultParamsWriter:
        return _TreeEnsembleWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _TreeEnsembleReader(cls)


class _TreeEnsembleWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        columns = {
            name: list(field) for name, field in self.instance.trees()._asdict().items()
        }
        write_small_table(self.sparkSession, pa.table(columns), f"{path}/trees")


class _TreeEnsembleReader(DefaultParamsReader):
    def load(self, path: str) -> TreeEnsemble:
        if not is_write_complete(self.sparkSession, f"{path}/trees"):
            raise ValueError(
                "This model was stored by an earlier version; train it again."
            )
        table = read_small_table(self.sparkSession, f"{path}/trees")
        model = TreeEnsemble(
            Trees(*(np.stack(table[name].to_numpy()) for name in Trees._fields))
        )
        metadata = self.loadMetadata(path, self.sparkSession)
        self.getAndSetParams(model._resetUid(metadata["uid"]), metadata)
        return model


def _batch_scorer(trees: Trees, spark: SparkSession) -> Callable[[str], Column]:
    ship_package(spark)
    scorer = trees.scorer()

    @arrow_udf("double")
    def sum_of_trees(features: pa.Array) -> pa.Array:
        return to_arrow_array(scorer.predict(SparseBatch.of(features)))

    return sum_of_trees


def _build_jvm_scorer(trees: Trees, spark: SparkSession) -> Transformer:
    """Build an MLlib model by exporting and loading the trees, the only way to do so from Python.

    The model's Python wrapper class is bypassed because it takes seconds to wrap a thousand trees.
    """
    with temporary_folder(spark, "trees") as folder:
        _export(trees, spark, folder)
        model = spark._jvm.org.apache.spark.ml.regression.GBTRegressionModel.load(
            folder
        )
    return JavaTransformer(model.setPredictionCol(SCORE_COLUMN))


def _export(trees: Trees, spark: SparkSession, folder: str) -> None:
    def build_metadata(class_name: str, **fields) -> str:
        identity = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "uid": class_name,
        }
        defaults = {
            "timestamp": 0,
            "sparkVersion": spark.version,
            "defaultParamMap": {},
        }
        params = {"featuresCol": "feature_vector", "impurity": "variance"}
        return json.dumps({**identity, **defaults, "paramMap": params, **fields})

    n_trees = len(trees.rates)
    n_slots = int(trees.slots.max()) + 1
    tree_metadata = {
        "treeID": np.arange(n_trees, dtype=np.int32),
        "metadata": [build_metadata("DecisionTreeRegressionModel")] * n_trees,
        "weights": np.ones(n_trees),
    }
    model_metadata = build_metadata(
        "GBTRegressionModel", numFeatures=n_slots, numTrees=n_trees
    )
    write_file(spark, f"{folder}/metadata/part-00000", model_metadata.encode())
    write_small_table(spark, pa.table(tree_metadata), f"{folder}/treesMetadata")
    write_small_table(spark, _build_node_table(trees), f"{folder}/data")


def _build_node_table(trees: Trees) -> pa.Table:
    """Build a table of the reachable nodes, using the schema of a saved MLlib ensemble."""
    counts, values = trees.nodes()

    def pad_leaves(field: np.ndarray, fill_value: float) -> np.ndarray:
        return np.hstack(
            [field, np.full(trees.leaf_values.shape, fill_value, field.dtype)]
        )

    slots = pad_leaves(trees.slots, NO_SPLIT)
    is_reachable = np.insert(
        np.repeat(trees.slots != NO_SPLIT, 2, axis=1), 0, True, axis=1
    )
    node_ids = np.cumsum(is_reachable, axis=1, dtype=np.int32) - 1
    tree, node = indices = np.nonzero(is_reachable)
    has_split = slots[indices] != NO_SPLIT
    count = counts[indices]
    value = values[indices]
    left_child = np.where(has_split, node_ids[tree, (2 * node + 1) * has_split], -1)

    def to_struct_array(**fields) -> pa.StructArray:
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def to_list_array(*columns: np.ndarray) -> pa.ListArray:
        offsets = np.arange(len(tree) + 1, dtype=np.int32) * len(columns)
        return pa.ListArray.from_arrays(offsets, np.column_stack(columns).ravel())

    node_data = to_struct_array(
        id=node_ids[indices],
        prediction=value,
        impurity=np.zeros(len(tree)),
        impurityStats=to_list_array(count, count * value, count * value**2),
        rawCount=count.astype(np.int64),
        gain=pad_leaves(trees.split_gains(), 0)[indices] / count,
        leftChild=left_child,
        rightChild=left_child + has_split,
        split=to_struct_array(
            featureIndex=slots[indices].astype(np.int32),
            leftCategoriesOrThreshold=to_list_array(
                pad_leaves(trees.thresholds, np.inf)[indices]
            ),
            numCategories=np.full(len(tree), -1, np.int32),
        ),
    )
    return pa.table({"treeID": tree.astype(np.int32), "nodeData": node_data})
