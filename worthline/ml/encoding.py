"""Feature encoding: imputed, standardised numeric values and one-hot encoded categories.

The statistics are fitted for many groups of rows at once, such as targets or folds. MLlib's
``Imputer`` and ``StandardScaler`` take a pass per group, and use an approximate median and the
sample standard deviation where the exact median and population standard deviation are needed.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    array_remove,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    first,
    format_string,
    get,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    posexplode,
    sqrt,
    struct,
    transform,
    try_divide,
    var_pop,
    when,
)
from pyspark.sql.types import BooleanType, NumericType, StringType

from worthline.concurrency import run_all
from worthline.functions.aggregates import total
from worthline.ml.sparse import as_vector, sparse_row
from worthline.ml.stored_params import StoredTransformer, literal, param
from worthline.operators.joins import LookupTable
from worthline.operators.ordering import exact_medians, with_position
from worthline.operators.sketches import QUANTILE_ACCURACY
from worthline.sources.storage import new_scratch_folder
from worthline.sources.tables import create_arrow_table, write_small_table

FEATURE_TYPES = ("numeric", "categorical")
NUMERIC_SLOT = "num__%s"
CATEGORY_SLOT = "cat__%s_%s"
# The plan is sent with every task, so category lists above this size use a lookup join instead.
MAX_CHARACTERS_IN_PLAN = 64 << 10
# Up to this many categories, a compiled linear search beats an interpreted binary search.
MAX_LINEAR_SEARCH_CATEGORIES = 32

# For overlapping groups: maps each disjoint subset of the rows to the groups that include it.
PartToGroups = Mapping[str, Sequence[str]] | None


def split_columns_by_type(
    df: DataFrame, input_cols: Sequence[str]
) -> tuple[list[str], list[str]]:
    """Split the input columns into numeric and categorical by data type, ignoring other types."""
    data_types = {name: df.schema[name].dataType for name in input_cols}
    numeric_cols = [
        name for name in input_cols if isinstance(data_types[name], NumericType)
    ]
    categorical_cols = [
        name
        for name in input_cols
        if isinstance(data_types[name], (BooleanType, StringType))
    ]
    return numeric_cols, categorical_cols


def _numeric_sql(name: str) -> str:
    return f"nanvl(double(`{name}`), null)"


def category_as_string(df: DataFrame, name: str) -> Column:
    """Return a categorical column as a string, formatting booleans as ``True`` and ``False``."""
    is_boolean = isinstance(df.schema[name].dataType, BooleanType)
    return (
        when(col(name), "True").when(~col(name), "False") if is_boolean else col(name)
    )


def _unpivot(
    df: DataFrame, group_col: str, values: Sequence[Column], data_type: str
) -> DataFrame:
    """Unpivot to long format: ``group_col``, the input's index as ``place``, and its ``value``."""
    value_array = array(*values).cast(f"array<{data_type}>")
    return df.select(group_col, posexplode(value_array).alias("place", "value"))


def _unpivot_numeric(
    df: DataFrame, group_col: str, input_cols: Sequence[str]
) -> DataFrame:
    return _unpivot(
        df, group_col, [expr(_numeric_sql(name)) for name in input_cols], "double"
    )


def _input_name(input_cols: Sequence[str]) -> Column:
    return lit(list(input_cols)).cast("array<string>")[col("place")].alias("input_name")


def _explode_to_groups(
    df: DataFrame, group_col: str, teaches: PartToGroups
) -> DataFrame:
    """Explode each row into one per group that includes its subset, overwriting ``group_col``."""
    if teaches is None:
        return df
    groups = literal(teaches, "map<string, array<string>>")[col(group_col)]
    return df.withColumn(group_col, explode(groups))


def _pool_stats(stats_df: DataFrame, group_col: str) -> DataFrame:
    """Combine per-subset statistics into statistics per group and input column."""
    n_values = col("n_rows") - col("n_missing")
    window = Window.partitionBy(group_col, "place")
    weighted_sum = F.sum(n_values * col("average")).over(window)
    pooled_mean = try_divide(weighted_sum, F.sum(n_values).over(window))
    sum_of_squares = n_values * (
        col("variance") + (col("average") - col("overall")) ** 2
    )
    return (
        stats_df.withColumn("overall", pooled_mean)
        .groupBy(group_col, "place")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_missing").alias("n_missing"),
            first("overall").alias("average"),
            try_divide(F.sum(sum_of_squares), F.sum(n_values)).alias("variance"),
            F.min("lowest").alias("lowest"),
            F.max("highest").alias("highest"),
        )
    )


def approx_medians(
    train_df: DataFrame, group_col: str, input_cols: Sequence[str]
) -> DataFrame:
    """Compute the value count and approximate median per group and numeric column in one pass."""
    numeric_cols, _ = split_columns_by_type(train_df, input_cols)
    return (
        _unpivot_numeric(train_df, group_col, numeric_cols)
        .groupBy(group_col, "place")
        .agg(
            count("value").alias("n_values"),
            percentile_approx("value", 0.5, QUANTILE_ACCURACY).alias("approx_median"),
        )
        .select(group_col, _input_name(numeric_cols), "n_values", "approx_median")
    )


def numeric_stats(
    train_df: DataFrame,
    group_col: str,
    input_cols: Sequence[str],
    exact: bool = True,
    teaches: PartToGroups = None,
) -> DataFrame:
    """Compute ``median`` and post-imputation ``mean`` and ``scale`` per group and numeric column.

    The mean and variance are adjusted for median-imputed rows analytically, avoiding a second pass.
    If ``exact`` is false the median is approximate, which avoids sorting the distinct values.
    """
    numeric_cols, _ = split_columns_by_type(train_df, input_cols)
    long_df = _unpivot_numeric(train_df, group_col, numeric_cols)
    stats_df = long_df.groupBy(group_col, "place").agg(
        count("*").alias("n_rows"),
        count_if(isnull("value")).alias("n_missing"),
        avg("value").alias("average"),
        var_pop("value").alias("variance"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
    )
    if teaches is not None:
        stats_df = _pool_stats(
            _explode_to_groups(stats_df, group_col, teaches), group_col
        )
    if not exact:
        approx_median = percentile_approx("value", 0.5, QUANTILE_ACCURACY).alias(
            "median"
        )
        medians_df = (
            _explode_to_groups(long_df, group_col, teaches)
            .groupBy(group_col, "place")
            .agg(approx_median)
        )
    elif teaches is None:
        medians_df = exact_medians(long_df, [group_col, "place"], "value")
    else:
        counts_df = _explode_to_groups(
            long_df.groupBy(group_col, "place", "value").count(), group_col, teaches
        )
        medians_df = exact_medians(
            counts_df, [group_col, "place"], "value", weight="count"
        )
    missing_rate = col("n_missing") / col("n_rows")
    shift = col("median") - col("average")
    stddev = sqrt((1 - missing_rate) * (col("variance") + missing_rate * shift * shift))
    mean = col("average") + missing_rate * shift
    is_constant = col("lowest") == col("highest")
    return stats_df.join(medians_df, [group_col, "place"], "left").select(
        group_col,
        _input_name(numeric_cols),
        "n_rows",
        "n_missing",
        "median",
        when(is_constant, col("median")).otherwise(mean).alias("mean"),
        when(is_constant, 1.0).otherwise(stddev).alias("scale"),
    )


def category_counts(
    train_df: DataFrame,
    group_col: str,
    input_cols: Sequence[str],
    teaches: PartToGroups = None,
) -> DataFrame:
    """Count rows per group, categorical column and category after imputation, as ``n_rows``.

    Nulls are imputed with the mode (the lowest category on ties), which is flagged by ``is_fill``.
    """
    _, categorical_cols = split_columns_by_type(train_df, input_cols)
    values = [category_as_string(train_df, name) for name in categorical_cols]
    counts_df = (
        _unpivot(train_df, group_col, values, "string")
        .groupBy(group_col, "place", "value")
        .count()
    )
    if teaches is not None:
        grouped = _explode_to_groups(counts_df, group_col, teaches).groupBy(
            group_col, "place", "value"
        )
        counts_df = grouped.agg(F.sum("count").alias("count"))
    is_not_null = isnotnull("value")
    # Safe to broadcast: one row per group and input column, regardless of the data size.
    modes_df = counts_df.groupBy(group_col, "place").agg(
        F.min(when(is_not_null, struct(-col("count"), "value")))["value"].alias("fill"),
        total("count", ~is_not_null).alias("n_missing"),
    )
    is_fill = col("value") == col("fill")
    return (
        counts_df.join(broadcast(modes_df), [group_col, "place"])
        .filter(is_not_null)
        .select(
            group_col,
            "place",
            _input_name(categorical_cols),
            col("value").alias("category"),
            (col("count") + when(is_fill, col("n_missing")).otherwise(0)).alias(
                "n_rows"
            ),
            is_fill.alias("is_fill"),
        )
    )


def category_slots(
    train_df: DataFrame, group_col: str, input_cols: Sequence[str]
) -> DataFrame:
    """Return ``category_counts`` with each category's ``slot`` name and index in ``features``."""
    numeric_cols, _ = split_columns_by_type(train_df, input_cols)
    has_slot = [
        (count(expr(_numeric_sql(name))) > 0).cast("int") for name in numeric_cols
    ]
    slot_offsets = LookupTable(
        train_df.groupBy(group_col).agg(sum(has_slot, lit(0)).alias("n_numeric")),
        [group_col],
    )
    categories_df = with_position(
        category_counts(train_df, group_col, input_cols),
        ["place", "category"],
        [group_col],
    )
    return slot_offsets.attach(categories_df).select(
        group_col,
        "input_name",
        "category",
        format_string(CATEGORY_SLOT, "input_name", "category").alias("slot"),
        (col("n_numeric") + col("position")).cast("int").alias("slot_index"),
        "n_rows",
        "is_fill",
    )


class Encoding(StoredTransformer):
    """Adds ``features``, the encoded inputs as a sparse row, and ``feature_vector`` for MLlib.

    Input columns are matched by name. A category unseen in training is encoded as all zeros.
    """

    numeric = param("numeric", "[input, fill value, centre, scale] per numeric slot")
    categorical = param(
        "categorical", "[input, fill category, categories] per categorical input"
    )

    def __init__(self, **values):
        super().__init__(**values)
        self._setDefault(numeric=[], categorical=[])

    def slot_names(self) -> list[str]:
        """Return the slot names in feature vector order."""
        names = [NUMERIC_SLOT % name for name, *_ in self.getOrDefault("numeric")]
        for name, _, categories in self.getOrDefault("categorical"):
            names += [CATEGORY_SLOT % (name, category) for category in categories]
        return names

    def without(self, input_cols: Sequence[str]) -> "Encoding":
        """Return a copy of this encoding that excludes the given input columns."""
        remaining_params = {
            feature_type: [
                entry
                for entry in self.getOrDefault(feature_type)
                if entry[0] not in input_cols
            ]
            for feature_type in FEATURE_TYPES
        }
        return Encoding(**remaining_params)

    def inputs(self) -> tuple[tuple[str, ...], tuple[str, ...]]:
        """Return the names of the numeric and categorical columns that are encoded."""
        numeric, categorical = (
            self.getOrDefault(feature_type) for feature_type in FEATURE_TYPES
        )
        return tuple(entry[0] for entry in numeric), tuple(
            entry[0] for entry in categorical
        )

    def signature(self) -> str:
        """Return a string key shared by encodings that produce the same slots and values."""
        return repr([self.getOrDefault(feature_type) for feature_type in FEATURE_TYPES])

    def _transform(self, df: DataFrame) -> DataFrame:
        return _encode(df, lit(""), {"": self})


def encode_by_group(
    df: DataFrame, group_col: str, encodings: Mapping[str, Encoding]
) -> DataFrame:
    """Encode each row with its group's encoding, dropping rows whose group has none.

    Encodings of the same input columns differ only in their constants, so they share one scan.
    """
    encodings_by_inputs = defaultdict(dict)
    for name, encoding in encodings.items():
        encodings_by_inputs[encoding.inputs()][name] = encoding
    encoded_dfs = [
        _encode(df.filter(col(group_col).isin(*batch)), col(group_col), batch)
        for batch in encodings_by_inputs.values()
    ]
    return (
        reduce(DataFrame.unionByName, encoded_dfs)
        if encoded_dfs
        else Encoding().transform(df.limit(0))
    )


def _encode(
    df: DataFrame, encoding_key: Column, encodings: Mapping[str, Encoding]
) -> DataFrame:
    """Apply the encoding selected by ``encoding_key``. All encodings must have the same inputs."""

    def lookup_param(
        feature_type: str, extract: Callable[[list], object], data_type: str
    ) -> Column:
        values = [
            extract(encoding.getOrDefault(feature_type))
            for encoding in encodings.values()
        ]
        return get(literal(values, f"array<{data_type}>"), col("_number"))

    # Use an index: Spark treats map lookups as cheap and would repeat the search for each constant.
    encoding_index = array_position(lit(list(encodings)), encoding_key).cast("int") - 1
    df = df.withColumn("_number", encoding_index if len(encodings) > 1 else lit(0))
    numeric_cols, categorical_cols = next(iter(encodings.values())).inputs()
    size = lit(len(numeric_cols))
    indices = list(map(lit, range(len(numeric_cols))))
    for col_index, name in enumerate(categorical_cols):
        fill_value = lookup_param(
            "categorical", lambda entries: entries[col_index][1], "string"
        )
        vocabularies = {
            key: encoding.getOrDefault("categorical")[col_index][2]
            for key, encoding in encodings.items()
        }
        category = coalesce(category_as_string(df, name), fill_value)
        if (
            sum(len(value) + 1 for vocab in vocabularies.values() for value in vocab)
            <= MAX_CHARACTERS_IN_PLAN
        ):
            categories = lookup_param(
                "categorical", lambda entries: entries[col_index][2], "array<string>"
            )
            category_index = _category_index(
                categories, category, max(map(len, vocabularies.values()))
            )
        else:
            df = _join_category_index(
                df, encoding_key, category, vocabularies, f"_rank_{col_index}"
            )
            category_index = col(f"_rank_{col_index}")
        indices.append(size + category_index)
        size += lookup_param(
            "categorical", lambda entries: len(entries[col_index][2]), "int"
        )

    scaling = lookup_param(
        "numeric",
        lambda entries: [x for entry in entries for x in entry[1:]],
        "array<double>",
    )
    scaled_values = array(
        *map(_standardise, range(len(numeric_cols)), numeric_cols)
    ).cast("array<double>")
    one_hot_indices = F.slice("_indices", len(numeric_cols) + 1, len(categorical_cols))
    # A lambda stops whole-stage codegen fusing this step into a method too long for the JVM to compile.
    ones = transform(one_hot_indices, lambda _: lit(1.0))
    all_indices = array(*(coalesce(index, lit(-1)) for index in indices)).cast(
        "array<int>"
    )
    valid_indices = array_remove(all_indices, -1)
    return (
        df.withColumns({"_scaling": scaling, "_indices": valid_indices})
        .withColumn(
            "features", sparse_row(size, col("_indices"), concat(scaled_values, ones))
        )
        .withColumn("feature_vector", as_vector())
        .drop(
            "_number",
            "_scaling",
            "_indices",
            *(f"_rank_{i}" for i in range(len(categorical_cols))),
        )
    )


def _join_category_index(
    df: DataFrame,
    encoding_key: Column,
    category: Column,
    vocabularies: Mapping[str, list[str]],
    name: str,
) -> DataFrame:
    """Add the column ``name`` with the index of ``category`` in the selected vocabulary, or null."""
    spark = df.sparkSession
    schema = f"_list string, _category string, {name} int"
    index_rows = (
        (key, value, index)
        for key, vocab in vocabularies.items()
        for index, value in enumerate(vocab)
    )
    path = new_scratch_folder(spark, "categories")
    write_small_table(spark, create_arrow_table(index_rows, schema), path)
    join_keys = {"_list": encoding_key, "_category": category}
    lookup = LookupTable(spark.read.schema(schema).parquet(path), list(join_keys))
    return lookup.attach(df.withColumns(join_keys)).drop(*join_keys)


def _standardise(place: int, name: str) -> Column:
    fill_value, centre, scale = (
        f"_scaling[{3 * place + offset}]" for offset in range(3)
    )
    return expr(f"(coalesce({_numeric_sql(name)}, {fill_value}) - {centre}) / {scale}")


def _category_index(categories: Column, value: Column, max_categories: int) -> Column:
    """Return the index of ``value`` among up to ``max_categories`` sorted categories, or null."""
    if max_categories <= MAX_LINEAR_SEARCH_CATEGORIES:
        return get(
            lit(list(range(max_categories))),
            array_position(categories, value).cast("int") - 1,
        )

    def binary_search_step(place: Column, step: Column) -> Column:
        return when(get(categories, place + step) <= value, place + step).otherwise(
            place
        )

    steps = lit([1 << power for power in reversed(range(max_categories.bit_length()))])
    return aggregate(
        steps,
        lit(0),
        binary_search_step,
        lambda place: when(get(categories, place) == value, place),
    )


def fit_encodings(
    train_df: DataFrame,
    group_col: str,
    input_cols: Sequence[str],
    exact: bool = True,
    teaches: PartToGroups = None,
) -> dict[str, Encoding]:
    """Fit an encoding per ``group_col`` value, omitting columns with no values in that group.

    With ``teaches``, ``group_col`` identifies subsets, each aggregated once for all its groups.
    Category names are part of the model, so they are collected to the driver; nothing larger is.
    """
    numeric_rows, category_rows = run_all(
        train_df.sparkSession,
        lambda: numeric_stats(
            train_df, group_col, input_cols, exact, teaches
        ).collect(),
        lambda: category_counts(train_df, group_col, input_cols, teaches).collect(),
    )
    numeric_params = defaultdict(dict)
    vocabularies = defaultdict(list)
    fill_values = {}
    for row in numeric_rows:
        numeric_params[row[group_col]][row.input_name] = [
            row.input_name,
            row.median,
            row.mean,
            row.scale,
        ]
    for row in category_rows:
        vocabularies[row[group_col], row.input_name].append(row.category)
        if row.is_fill:
            fill_values[row[group_col], row.input_name] = row.category

    def build_encoding(group: str) -> Encoding:
        stats = [
            numeric_params[group][name]
            for name in input_cols
            if name in numeric_params[group]
        ]
        return Encoding(
            numeric=[entry for entry in stats if None not in entry],
            categorical=[
                [name, fill_values[group, name], sorted(vocabularies[group, name])]
                for name in input_cols
                if (group, name) in fill_values
            ],
        )

    return {
        group: build_encoding(group)
        for group in sorted({*numeric_params, *(group for group, _ in fill_values)})
    }
