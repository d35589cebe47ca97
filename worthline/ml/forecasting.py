"""Point-in-time lifetime value forecasts by monthly cohort."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when, zeroifnull

from worthline.functions.times import days, month_of
from worthline.ml.encoding import Encoding, encode_by_group, fit_encodings
from worthline.ml.learners import RIDGE
from worthline.ml.linear import predict_with_selected_model
from worthline.ml.recoding import count_and_mean, cross_products_per_set
from worthline.ml.stored_params import literal
from worthline.operators.early_features import EARLY_FEATURE_COLUMNS
from worthline.operators.targets import HORIZON_DAYS, LTV

# For visitors with no orders, a null in these columns means 0 rather than unknown.
ZERO_FILL_COLUMNS = ["n_orders", "revenue_total", "orders_per_session", LTV]


def forecast_by_cohort(
    early_features_df: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast each visitor in stored ``build_early_features`` output with their cohort's ridge model.

    Each cohort's encoding and model are fitted on the ``n_train`` visitors whose horizon had ended
    by the start of that month. ``baseline`` is their mean LTV. With no training data, it and
    ``forecast`` are null. ``actual`` is null until the visitor's own horizon ends.

    Each training row is aggregated and encoded once, however many cohorts train on it.
    """
    visitors_df = early_features_df.fillna(0, ZERO_FILL_COLUMNS).withColumns(
        {"cohort": month_of("first_session").cast("string"), "label": col(LTV)}
    )
    cohorts = sorted(
        row.cohort for row in visitors_df.select("cohort").distinct().collect()
    )
    horizon_end = col("first_session") + days(horizon_days + 1)
    eligible_cohorts = (
        when(horizon_end <= lit(month).cast("timestamp_ntz"), month)
        for month in cohorts
    )
    first_eligible_cohort = coalesce(*eligible_cohorts, lit(None).cast("string"))
    train_df = visitors_df.withColumn("cohort", first_eligible_cohort).filter(
        isnotnull("cohort")
    )
    subset_to_cohorts = {
        cohort: cohorts[index:] for index, cohort in enumerate(cohorts)
    }
    fitted_encodings = fit_encodings(
        train_df, "cohort", EARLY_FEATURE_COLUMNS, teaches=subset_to_cohorts
    )
    cross_products = cross_products_per_set(
        train_df, "cohort", subset_to_cohorts, fitted_encodings
    )
    models = {cohort: RIDGE.solve(totals) for cohort, totals in cross_products.items()}
    cohort_stats = {
        cohort: count_and_mean(totals) for cohort, totals in cross_products.items()
    }

    def lookup_cohort_stat(stat_index: int, data_type: str) -> Column:
        values = {cohort: stats[stat_index] for cohort, stats in cohort_stats.items()}
        return literal(values, f"map<string, {data_type}>")[col("cohort")]

    encodings = {cohort: fitted_encodings.get(cohort, Encoding()) for cohort in cohorts}
    return encode_by_group(visitors_df, "cohort", encodings).select(
        "uid",
        col("cohort").cast("date").alias("cohort_month"),
        zeroifnull(lookup_cohort_stat(0, "bigint")).alias("n_train"),
        predict_with_selected_model(col("cohort"), models).alias("forecast"),
        lookup_cohort_stat(1, "double").alias("baseline"),
        when(col("is_mature"), col("label")).alias("actual"),
    )
