"""Monthly backtests against fits and counts made one month at a time."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from fraudspark.operators import metrics, models
from fraudspark.operators.featurizer import fit_features
from fraudspark.plans import modeling
from fraudspark.sources.tables import train_table


@pytest.fixture(autouse=True)
def one_tree(monkeypatch):
    """One tree over all rows and features: quick, and the same in every fit."""
    small = models.random_forest(trees=1, max_depth=4).setBootstrap(False) \
        .setFeatureSubsetStrategy("all")
    monkeypatch.setattr(models, "random_forest", lambda: small)


def test_each_month_is_judged_by_earlier_ones(spark, sf001):
    rows = train_table(spark, sf001).dropDuplicates(["txn_id"]).where("unix_time < 1746057600")
    found = {r["month"]: r for r in modeling.backtest_by_month(rows).collect()}
    assert sorted(found) == [date(2025, m, 1) for m in (2, 3, 4)]
    start, end = 1740787200, 1743465600  # March 2025 in UTC
    labelled = rows.where("is_fraud IS NOT NULL")
    before, march = labelled.where(F.col("unix_time") < start), \
        labelled.where(F.col("unix_time").between(start, end - 1))
    row = found[date(2025, 3, 1)]
    assert (row["fitted"], row["payments"]) == (before.count(), march.count())
    assert row["fraud_cases"] == march.where("is_fraud = 1").count()
    assert 0 <= row["roc_auc"] <= 1 and 0 <= row["f1"] <= 1
    fitted = models.fit(fit_features(before), models.random_forest(), before)
    alone = metrics.roc_auc(models.score(fitted, march, keep=("is_fraud",))).first()["roc_auc"]
    assert row["roc_auc"] == pytest.approx(alone)


def test_months_without_both_labels_before_them_have_no_metrics(spark, sf0001):
    rows = train_table(spark, sf0001).where("is_fraud = 0 AND unix_time < 1743465600")
    found = modeling.backtest_by_month(rows).collect()
    assert len(found) == 2 and all(r["roc_auc"] is None and r["f1"] is None for r in found)
    assert modeling.backtest_by_month(rows.limit(0)).count() == 0
