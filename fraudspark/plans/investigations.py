"""Jobs that trace fraud through cards, merchants and places."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraudspark.operators import card_trails, hotspots, rings
from fraudspark.sources.tables import holdout_table, train_table


def impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments that a card can't have made in person after its previous one."""
    return card_trails.impossible_travel({"train": train_table(spark, data_dir),
                                          "test": holdout_table(spark, data_dir)})


def common_purchase_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants whose customers' cards were used for fraud soon afterwards."""
    return card_trails.common_purchase_points(train_table(spark, data_dir))


def fraud_hotspots_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas in which fraud cases crowd together on the map."""
    return hotspots.fraud_hotspots_by_place(train_table(spark, data_dir))


def fraud_ring_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards and merchants by how closely shared payments tie them to fraud."""
    return rings.fraud_ring_risk(train_table(spark, data_dir))
