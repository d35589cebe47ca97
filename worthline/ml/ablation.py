"""Feature ablation: measure how much a model's accuracy depends on particular features."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from worthline.ml.design import Design
from worthline.ml.encoding import encode_by_group
from worthline.ml.evaluation import error_metrics
from worthline.ml.learners import RIDGE, Learner
from worthline.ml.training_sets import TrainingSets, predict_by_group

# These features cover a customer's full order history, so they leak the lifetime value target.
ORDER_FEATURES = (
    "n_orders",
    "revenue_total",
    "avg_order_value",
    "conversion_delay_days",
    "order_span_days",
    "orders_per_session",
    "avg_days_between_orders",
    "conversion_weekday",
)


def compare_feature_sets(
    design: Design,
    excluded_features: Mapping[str, Sequence[str]],
    learner: Learner = RIDGE,
) -> DataFrame:
    """Fit one model per ``input_set`` without its excluded features and return errors per split.

    ``design`` must have exactly one target.
    """
    (encoding,) = design.encodings.values()
    encodings = {
        name: encoding.without(columns) for name, columns in excluded_features.items()
    }
    exploded = design.rows.withColumn(
        "input_set", explode(lit(list(excluded_features)))
    )
    encoded = encode_by_group(exploded, "input_set", encodings)
    models = learner.fit(
        TrainingSets(encoded.filter(design.periods.is_train()), "input_set")
    )
    scored = predict_by_group(encoded, "input_set", models)
    with_slot_counts = scored.withColumn("n_slots", col("features.size"))
    return error_metrics(with_slot_counts, "input_set", "split", "n_slots")
