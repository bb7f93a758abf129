"""Card history, drift, merging the feed, and CSV exports of odd values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from support import duck, rows_of, sql_rows

from fraudspark.operators.card_history import CARD_HISTORY_FEATURES_SQL, card_history
from fraudspark.operators.drift import value_drift
from fraudspark.operators.merging import (MERGE_FEED_INTO_TRAINING_SQL, MERGED_COLUMNS,
                                          as_training, merge_confirmed)
from fraudspark.plans import features, loading
from fraudspark.sources.files import write_table
from fraudspark.sources.tables import TRANSACTION_SCHEMA, feed_table, holdout_table, train_table


def test_card_history_matches_sql(spark, odd):
    assert rows_of(features.card_history_features(spark, odd)) == \
        sql_rows(duck(odd), CARD_HISTORY_FEATURES_SQL)


def test_card_history_at_the_edges_of_a_day(spark):
    # Made-up payments of one card: 24 hours before, one second more, and the same second.
    schema = "txn_id long, cc_num long, unix_time long, amt double"
    earlier = spark.createDataFrame([(1, 7, 1_000_000, 10.1), (2, 7, 999_999, 20.2),
                                     (2, 7, 999_999, 20.2), (3, 7, 1_086_400, 5.0)], schema)
    asked = spark.createDataFrame([(1, 7, 1_086_400, 30.3), (9, 8, 5, None)], schema)
    found = {r["txn_id"]: tuple(r)[2:] for r in card_history(asked, earlier).collect()}
    assert found == {1: (1, 10.1, 86_400, pytest.approx(2.0)), 9: (0, 0.0, None, None)}


def test_merge_matches_sql_whole_repeated_and_in_parts(spark, odd):
    feed, train = feed_table(spark, odd), as_training(train_table(spark, odd))
    expected = sql_rows(duck(odd), MERGE_FEED_INTO_TRAINING_SQL)
    assert rows_of(loading.merge_feed_into_training(spark, odd)) == expected
    early = F.col("seq_no") % 2 == 0
    merged = merge_confirmed(merge_confirmed(train, feed.where(early)), feed.where(~early))
    assert rows_of(merge_confirmed(merged, feed).select(*MERGED_COLUMNS)) == expected


def test_drift_equals_brute_force(spark, odd):
    # Made-up values with ties and NULLs.
    a, b = [1.0, 2.0, 2.0, 5.0, None], [2.0, 3.0, 9.0]
    left, right = (spark.createDataFrame([(v,) for v in side], "x double") for side in (a, b))
    row = value_drift(left, right, ["x"]).first()
    a = a[:-1]
    largest = max(abs(sum(v <= x for v in a) / len(a) - sum(v <= x for v in b) / len(b))
                  for x in a + b)
    assert (row["base"], row["current"], row["drift"]) == (4, 3, pytest.approx(largest))
    found = features.feature_drift_in_feed(spark, odd).collect()
    vocabulary = features.category_vocabulary(spark, odd).count()
    assert len({r["Feature"] for r in found}) == len(found) == 5 + vocabulary - 1
    assert all(0 <= r["drift"] <= 1 for r in found)


def test_feature_csv_has_a_column_for_each_stored_category(spark, odd):
    found = features.export_feature_csv(spark, odd).orderBy("position").collect()
    train = train_table(spark, odd)
    rows, counts = train.count(), dict(train.groupBy("category").count().collect())
    names = [r["category"] for r in features.category_vocabulary(spark, odd)
             .orderBy("position").collect()][1:]
    assert [r["column_name"] for r in found[6:]] == [f"category_{n}" for n in names]
    for row, name in zip(found[6:], names):
        assert (row["filled"], row["mean"]) == (rows, pytest.approx(counts[name] / rows))
    assert found[0]["filled"] == train.where("amt IS NOT NULL").count()


def test_csv_exports_keep_every_value(spark, odd, tmp_path):
    # Made-up names with line breaks, quotes, backslashes and edge spaces.
    train = train_table(spark, odd).limit(40).withColumn("merchant", F.element_at(F.lit(
        [' a "b",\\', "two\nlines", "cr\r\nlf ", '"', "é\\\"", "\t"]),
        (F.pmod("txn_id", F.lit(6)) + 1).cast("int")))
    test = holdout_table(spark, odd)
    folders = [str(tmp_path / n) for n in ("train", "test", "load")]
    write_table(train.repartition(2), folders[0], fmt="csv")
    turned = train.select(*reversed(train.columns))
    write_table(turned, folders[0], mode="append", fmt="csv")
    write_table(test, folders[1], fmt="csv")
    texts = [f.name for f in TRANSACTION_SCHEMA if f.dataType.simpleString() == "string"]
    for _ in range(2):
        loaded = loading.load_csv_exports(spark, *folders)
        for name, source in (("fraud_train", train.unionByName(train)), ("fraud_test", test)):
            expected = source.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in texts})
            assert rows_of(loaded.where(F.col("table") == name).drop("table")) == rows_of(expected)
    write_table(test.drop("amt"), folders[1], fmt="csv")
    with pytest.raises(ValueError, match="amt"):
        loading.load_csv_exports(spark, *folders)
