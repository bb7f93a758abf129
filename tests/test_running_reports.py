"""Reports that take in the feed in parts against a full recount."""

from __future__ import annotations

from fraudspark.operators.merging import as_training, merge_confirmed
from fraudspark.operators.reports import eda_report
from fraudspark.operators.running_reports import RunningReports
from fraudspark.session import fresh_path
from fraudspark.sources.tables import feed_table, train_table
from support import rows_of


def test_any_parts_in_any_order_equal_a_recount(spark, odd):
    """The feed also corrects training payments here, and one part comes twice."""
    train, feed = train_table(spark, odd), feed_table(spark, odd)
    corrected = feed.withColumn("txn_id", feed.txn_id - 1_400_000_000_000 + 1_000_000_000_000) \
        .where("seq_no % 5 = 0")
    feed = feed.unionByName(corrected)
    reports = RunningReports(spark, fresh_path(spark, "test_reports"))
    reports.start(train)
    parts = [feed.where(feed.seq_no % 2 == i) for i in (1, 0)]
    for part in [*parts, parts[0], feed.limit(0)]:
        reports.take_in(part)
    whole = merge_confirmed(as_training(train), feed)
    assert whole.where("source = 'train'").count() < train.select("txn_id").distinct().count()
    assert rows_of(reports.read()) == rows_of(eda_report(whole))
