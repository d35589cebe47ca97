"""Single-pass cross products for linear models on expanding, separately encoded training sets.

For rows with the same missing inputs, the features of one encoding are an affine function of those
of another. Cross products are therefore aggregated once, in the encoding of the first set that
contains the rows, and the model-sized aggregates are then converted for each later set.
"""

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, isnan, isnull, when

from worthline.ml.encoding import Encoding, split_columns_by_type, encode_by_group
from worthline.ml.linear import FIRST_SLOT, LABEL, ONE, cross_products


def cross_products_per_set(
    df: DataFrame,
    first_set_col: str,
    containing_sets: Mapping[str, Sequence[str]],
    encodings: Mapping[str, Encoding],
) -> dict[str, pa.Table]:
    """Compute ``cross_products`` for each non-empty training set, in that set's encoding.

    ``first_set_col`` holds the name of the first set that contains a row, and ``containing_sets``
    maps that name to all sets that do. Each of them must be a superset of the first set. The
    result may have several totals for the same pair of terms.
    """
    input_cols = sorted(
        {name for enc in encodings.values() for cols in enc.inputs() for name in cols}
    )
    numeric_cols, _ = split_columns_by_type(df, input_cols)
    missing_flags = (
        isnull(c) | isnan(c) if c in numeric_cols else isnull(c) for c in input_cols
    )
    missing_markers = (
        when(is_missing, str(i)) for i, is_missing in enumerate(missing_flags)
    )
    keyed_df = df.withColumn(
        "part", concat_ws("/", first_set_col, concat_ws(" ", *missing_markers))
    )
    products = cross_products(
        encode_by_group(keyed_df, first_set_col, encodings)
    ).toArrow()
    tables_by_set = defaultdict(list)
    for part in sorted(products["part"].unique().tolist()):
        first_set, _, missing_indices = part.rpartition("/")
        missing_cols = {input_cols[int(i)] for i in missing_indices.split()}
        part_products = products.filter(pc.field("part") == part)
        for name in containing_sets[first_set]:
            tables_by_set[name].append(
                _recode_cross_products(
                    part_products, encodings[first_set], encodings[name], missing_cols
                )
            )
    return {name: pa.concat_tables(tables) for name, tables in tables_by_set.items()}


def count_and_mean(products: pa.Table) -> tuple[int, float]:
    """Return the row count and mean label derived from the cross products."""
    row, column, total = (
        products[name].to_numpy() for name in ("row", "column", "total")
    )
    n_rows, label_sum = (
        total[(row == ONE) & (column == term)].sum() for term in (ONE, LABEL)
    )
    return round(n_rows), float(label_sum / n_rows)


def _build_term_mapping(
    old: Encoding, new: Encoding, missing_cols: Collection[str]
) -> tuple[np.ndarray, ...]:
    """Return each old term's new index and factor, and each new term's offset and position."""
    terms, factors, offsets, positions = (
        [ONE, LABEL],
        [1.0, 1.0],
        [0.0, 0.0],
        [ONE, LABEL],
    )
    old_params = {name: params for name, *params in old.getOrDefault("numeric")}
    for name, fill, centre, scale in new.getOrDefault("numeric"):
        if name in old_params:
            terms.append(len(offsets))
            factors.append(0.0 if name in missing_cols else old_params[name][2] / scale)
        offsets.append(
            ((fill if name in missing_cols else old_params[name][1]) - centre) / scale
        )
        positions.append(len(positions))
    old_params = {
        name: categories for name, _, categories in old.getOrDefault("categorical")
    }
    for name, fill, categories in new.getOrDefault("categorical"):
        category_terms = {
            category: term for term, category in enumerate(categories, len(offsets))
        }
        terms += [category_terms[category] for category in old_params.get(name, ())]
        factors += [float(name not in missing_cols)] * len(old_params.get(name, ()))
        offsets += [
            float(name in missing_cols and category == fill) for category in categories
        ]
        positions += [positions[-1] + 1] * len(categories)
    return tuple(map(np.array, (terms, factors, offsets, positions)))


def _recode_cross_products(
    products: pa.Table, old: Encoding, new: Encoding, missing_cols: Collection[str]
) -> pa.Table:
    """Convert the cross products of rows that lack ``missing_cols`` to the ``new`` encoding."""
    terms, factors, offsets, positions = _build_term_mapping(old, new, missing_cols)
    row, column, total = (
        products[name].to_numpy() for name in ("row", "column", "total")
    )
    factor = factors[row] * factors[column]
    row, column, total = (
        arr[factor != 0] for arr in (terms[row], terms[column], total * factor)
    )
    sums = np.bincount(column, total * (row == ONE), len(offsets))
    # Over n rows: sum((x + a)(y + b)) = sum(xy) + (sum(x) + na/2) * b + a * (sum(y) + nb/2).
    adjusted_sums = sums + sums[ONE] * offsets / 2
    i, j = map(
        np.ravel, np.meshgrid(np.flatnonzero(adjusted_sums), np.flatnonzero(offsets))
    )
    row, column = np.append(row, np.minimum(i, j)), np.append(column, np.maximum(i, j))
    total = np.append(total, adjusted_sums[i] * offsets[j] * (1 + (i == j)))
    keys = {
        "size": np.full(len(row), len(offsets) - FIRST_SLOT),
        "place": positions[row],
    }
    return pa.table({**keys, "row": row, "column": column, "total": total})
