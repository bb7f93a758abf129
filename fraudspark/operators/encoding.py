"""Category vocabulary and one-hot flags.

The vocabulary is the sorted list of distinct non-NULL categories, compared
exactly (case, spaces and accents matter) and ordered by Unicode code point.
It fixes the flag layout: one 0/1 flag per value except the first, so the
layout never depends on the batch being encoded.  A NULL or unseen category
gets all zeros.

Flags are an ``array<int>`` column.  The value-to-position lookup is a
constant-folded literal map; for ordinary vocabularies the flags are plain
integer comparisons that stay inside generated code.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Up to this width flags are built as explicit comparisons and values are found
# in a literal map (generated code); beyond it as one higher-order function and
# by a broadcast join.
_EXPLICIT_FLAGS_MAX = 512


def vocabulary_table(df: DataFrame, column: str = "category") -> DataFrame:
    """Distinct non-NULL values of ``column`` with their 1-based positions in
    code-point order."""
    distinct = df.where(F.col(column).isNotNull()).select(column).distinct()
    return distinct.withColumn("position", F.row_number().over(Window.orderBy(column)))


def vocabulary(df: DataFrame, column: str = "category") -> list[str]:
    """Distinct non-NULL values of ``column`` in code-point order.

    Every encoded row has a flag for each of them, so a list that fits in a
    row of the result also fits in the driver.
    """
    distinct = df.where(F.col(column).isNotNull()).select(column).distinct()
    # Python orders str by code point, the same order as Spark's binary strings.
    return sorted(r[0] for r in distinct.collect())


def look_up(df: DataFrame, values: Sequence[str], column: str,
            found: Mapping[str, tuple[Sequence, str]]) -> DataFrame:
    """Add columns that hold something for each of ``values``, else NULL.

    ``found`` gives each new column's entries, one per value, and its type.
    """
    if not values:
        return df.withColumns({name: F.lit(None).cast(kind) for name, (_, kind) in found.items()})
    if len(values) <= _EXPLICIT_FLAGS_MAX:
        return df.withColumns({
            name: F.try_element_at(F.map_from_arrays(
                F.lit(list(values)), F.lit(list(entries)).cast(f"array<{kind}>")), F.col(column))
            for name, (entries, kind) in found.items()})
    schema = ", ".join(["_value string", *[f"{name} {kind}" for name, (_, kind) in found.items()]])
    table = df.sparkSession.createDataFrame(
        list(zip(values, *[entries for entries, _ in found.values()])), schema)
    return df.join(F.broadcast(table), F.col(column) == F.col("_value"), "left").drop("_value")


def flags_from_position(pos: Column, width: int, drop_first: bool = True) -> Column:
    """Flags from a precomputed 1-based vocabulary position (NULL = no flag)."""
    positions = list(range(2 if drop_first else 1, width + 1))
    if not positions:
        return F.array().cast("array<int>")
    if len(positions) <= _EXPLICIT_FLAGS_MAX:
        return F.array(*[F.when(pos == p, 1).otherwise(0) for p in positions])
    return F.transform(F.lit(positions), lambda p: F.when(p == pos, 1).otherwise(0))


def one_hot(df: DataFrame, values: Sequence[str], column: str = "category",
            output: str = "category_flags", drop_first: bool = True) -> DataFrame:
    """Add the flag array of ``column`` against a fixed vocabulary.

    The vocabulary position is looked up once per row in its own projection;
    the flags then compare integers.
    """
    staged = look_up(df, values, column, {"_pos": (range(1, len(values) + 1), "int")})
    return staged.withColumn(output, flags_from_position(F.col("_pos"), len(values), drop_first)) \
        .drop("_pos")


def one_hot_observed(df: DataFrame, column: str = "category"):
    """Flags over the values present in this input itself, none dropped.

    Returns the DataFrame with ``observed_values`` (the same array on every
    row) and ``observed_flags``, plus the observed value list.
    """
    observed = vocabulary(df, column)
    out = one_hot(df.withColumn("observed_values", F.lit(observed).cast("array<string>")),
                  observed, column, "observed_flags", drop_first=False)
    return out, observed


def align_flags(df: DataFrame, observed: Sequence[str], expected: Sequence[str],
                flags_col: str = "observed_flags", output: str = "category_flags") -> DataFrame:
    """Reorder observed flags to an expected layout.

    For each expected value the row's observed flag is taken when the input
    had that value, else 0; flags of values outside the layout are dropped.
    The index mapping is worked out once from the two value lists.
    """
    where = {v: i for i, v in enumerate(observed)}
    places = [where.get(v, -1) for v in expected]
    if not places:
        aligned = F.array()
    elif len(places) <= _EXPLICIT_FLAGS_MAX:
        aligned = F.array(*[F.col(flags_col)[p] if p >= 0 else F.lit(0) for p in places])
    else:
        aligned = F.transform(F.lit(places), lambda p: F.coalesce(F.get(flags_col, p), F.lit(0)))
    return df.withColumn(output, aligned.cast("array<int>"))


def unseen_categories(test: DataFrame, train: DataFrame, column: str = "category") -> DataFrame:
    """Non-NULL test categories absent from training, with their test row counts.

    Both sides are aggregated before the anti-join, so only one row per
    category crosses the shuffle.
    """
    test_counts = (test.where(F.col(column).isNotNull()).groupBy(column)
                   .agg(F.count(F.lit(1)).alias("test_rows")))
    seen = train.where(F.col(column).isNotNull()).select(column).distinct()
    return test_counts.join(seen, on=column, how="left_anti")


# Expected results as DuckDB SQL over views named card_txn_train and card_txn_test.
CATEGORY_VOCABULARY_SQL = """
SELECT category, CAST(row_number() OVER (ORDER BY category) AS INTEGER) AS position
FROM (SELECT DISTINCT category FROM card_txn_train WHERE category IS NOT NULL)
"""

UNSEEN_TEST_CATEGORIES_SQL = """
SELECT category, count(*) AS test_rows FROM card_txn_test
WHERE category IS NOT NULL
  AND category NOT IN (SELECT category FROM card_txn_train WHERE category IS NOT NULL)
GROUP BY category
"""

_TRAIN_LAYOUT = """
    SELECT list(category ORDER BY category)[2:] AS layout
    FROM (SELECT DISTINCT category FROM card_txn_train WHERE category IS NOT NULL)"""

ONE_HOT_CATEGORIES_SQL = f"""
SELECT t.txn_id, t.category,
       CAST(list_transform(({_TRAIN_LAYOUT}),
                           lambda x: CASE WHEN x = t.category THEN 1 ELSE 0 END)
            AS INTEGER[]) AS category_flags
FROM card_txn_test t
"""

_TEST_VALUES = """
    SELECT list(category ORDER BY category)
    FROM (SELECT DISTINCT category FROM card_txn_test WHERE category IS NOT NULL)"""

ONE_HOT_OBSERVED_CATEGORIES_SQL = f"""
SELECT t.txn_id, t.category, ({_TEST_VALUES}) AS observed_values,
       CAST(list_transform(({_TEST_VALUES}),
                           lambda x: CASE WHEN x = t.category THEN 1 ELSE 0 END)
            AS INTEGER[]) AS observed_flags
FROM card_txn_test t
"""

# Aligning observed flags to the training layout must equal direct encoding.
ALIGN_OBSERVED_FLAGS_TO_TRAINING_SQL = ONE_HOT_CATEGORIES_SQL
