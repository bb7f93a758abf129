"""Card bursts in the feed: any order of files, restarts, and what is forgotten."""

from __future__ import annotations

from datetime import datetime, timedelta

from fraudspark.session import fresh_path
from fraudspark.sources.tables import FEED_SCHEMA, feed_table
from fraudspark.streaming.bursts import CARD_BURSTS_IN_FEED_SQL, follow_bursts, read_bursts
from fraudspark.streaming.feed import read_feed
from support import duck, rows_of, sql_rows

START = datetime(2025, 12, 1, 12)


def run(spark, root: str, **settings):
    return follow_bursts(read_feed(spark, f"{root}/landing/*"), f"{root}/table",
                         f"{root}/checkpoint", **settings)


def test_bursts_do_not_depend_on_files_or_restarts(spark, odd):
    """The later half of the sequence comes first, then the run restarts."""
    root, feed = fresh_path(spark, "test_bursts"), feed_table(spark, odd)
    middle = feed.approxQuantile("seq_no", [0.5], 0.01)[0]
    late = feed.seq_no > middle
    for part, rows in enumerate([feed.where(late), feed.where(~late)]):
        rows.coalesce(2).write.parquet(f"{root}/landing/{part}")
        run(spark, root)
    run(spark, root)
    assert rows_of(read_bursts(spark, f"{root}/table")) == \
        sql_rows(duck(odd), CARD_BURSTS_IN_FEED_SQL)


def deliveries(spark, rows: list[tuple]):
    """Made-up payments: sequence number, payment, card, minutes of payment and arrival, amount."""
    return spark.createDataFrame([
        (seq, START + timedelta(minutes=arrival), txn, str(START + timedelta(minutes=time)), card,
         None, None, amt, None, None, None, None)
        for seq, txn, card, time, arrival, amt in rows], FEED_SCHEMA).coalesce(1)


def test_settled_bursts_are_forgotten_and_stay_right(spark):
    root, day = fresh_path(spark, "test_bursts"), 24 * 60
    waves = [
        [(1, 1, 7, 0, 1, 5.0), (2, 2, 7, 60, 61, None), (3, 3, 8, 0, 2, 1.5), (4, 9, 9, 5, 6, 2.0)],
        # Payment 4 joins the two bursts of card 7; payment 3 is only repeated.
        [(5, 4, 7, 30, 90, 0.25), (6, 3, 8, 0, 95, 1.5)],
        [(7, 5, 8, 5 * day, 5 * day + 1, 3.0)],
        # Too late to count, whether known or not.
        [(8, 1, 7, 0, 5 * day + 2, 5.0), (9, 6, 7, 10, 5 * day + 3, 9.0),
         (10, 7, 8, 5 * day + 20, 5 * day + 21, 1.0)]]
    for part, rows in enumerate(waves):
        deliveries(spark, rows).write.parquet(f"{root}/landing/{part}")
        query = run(spark, root, latest=day * 60, disorder="1 hour")
    found = {(r["cc_num"], (r["burst_start"] - START).total_seconds() / 60,
              (r["burst_end"] - START).total_seconds() / 60, r["payments"], r["amt_total"])
             for r in read_bursts(spark, f"{root}/table").collect()}
    assert found == {(7, 0, 60, 3, 5.25), (8, 0, 0, 1, 1.5), (9, 5, 5, 1, 2.0),
                     (8, 5 * day, 5 * day + 20, 2, 4.0)}
    # Card 9 never paid again and is gone; card 7 only holds its late deliveries.
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 2


def test_many_cards_share_few_groups(spark):
    """Calls and state entries depend on the groups, not on the number of cards."""
    root = fresh_path(spark, "test_bursts")
    for part in range(2):
        deliveries(spark, [(2 * card + part, 2 * card + part, card, 20 * part, 20 * part + 1, 1.5)
                           for card in range(300)]).write.parquet(f"{root}/landing/{part}")
        query = run(spark, root, card_groups=4)
    found = read_bursts(spark, f"{root}/table").collect()
    assert {(r["cc_num"], r["burst_start"], r["burst_end"], r["payments"], r["amt_total"])
            for r in found} == {(card, START, START + timedelta(minutes=20), 2, 3.0)
                                for card in range(300)}
    assert len(found) == 300
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 4


def test_an_earlier_delivery_read_later_corrects_the_amount(spark):
    root = fresh_path(spark, "test_bursts")
    for part, row in enumerate([(2, 1, 7, 0, 9, 5.0), (1, 1, 7, 0, 3, 4.0)]):
        deliveries(spark, [row]).write.parquet(f"{root}/landing/{part}")
        run(spark, root)
    assert [r["amt_total"] for r in read_bursts(spark, f"{root}/table").collect()] == [4.0]


def test_a_group_may_hold_only_payments_that_do_not_count(spark):
    root = fresh_path(spark, "test_bursts")
    for part in range(2):
        deliveries(spark, [(part, part, 7, 0, 20 * 24 * 60 + part, 5.0)]) \
            .write.parquet(f"{root}/landing/{part}")
        query = run(spark, root)
    assert read_bursts(spark, f"{root}/table").collect() == []
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 1
