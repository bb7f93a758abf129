"""Places where fraud cases crowd together, whatever state or city they lie in.

Density clustering: a case is dense if enough cases lie near it, and dense
cases near each other belong to one hotspot.  Positions are points in space (in
km from the Earth's centre), so neither the 180th meridian nor the poles are
special.

Points are summed up in cells much smaller than 'near', each with the box that
its points fill.  Two boxes that are near, or apart, throughout settle all pairs
of their points at once.  Only points of boxes that are partly near each other
are compared one by one, and only where that can still change the result.  So
the work follows the area with payments, not the number of pairs, and a city
with most cases costs as much as any other.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudspark.functions.geography import EARTH_RADIUS_KM, is_position
from fraudspark.session import materialize

NEAR_KM = 25.0
#: Cases near a dense case, itself included.
LEAST_CASES = 3
AXES = ("x", "y", "z")
#: Sides of a cell for each 'near', so that all points of a cell are near each other.
CELLS_PER_NEAR = 10


@dataclass(frozen=True)
class Grid:
    """Cells of a size that suits ``near_km`` along the surface."""

    near_km: float = NEAR_KM

    @property
    def chord(self) -> Column:
        """The straight distance of points ``near_km`` apart along the surface."""
        return 2 * EARTH_RADIUS_KM * F.sin(F.lit(self.near_km / 2 / EARTH_RADIUS_KM))

    def place(self, payments: DataFrame, lat: str, lon: str) -> DataFrame:
        """Add the position in space and its ``cell``."""
        up, east = F.radians(lat), F.radians(lon)
        placed = payments.withColumns({
            "x": EARTH_RADIUS_KM * F.cos(up) * F.cos(east),
            "y": EARTH_RADIUS_KM * F.cos(up) * F.sin(east), "z": EARTH_RADIUS_KM * F.sin(up)})
        side = self.near_km / CELLS_PER_NEAR
        return placed.withColumn("cell", F.struct(*[F.floor(F.col(a) / side).alias(a)
                                                    for a in AXES]))

    def near_cells(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Pairs of cells with points that may be near, as ``l`` and ``r``.

        ``sure`` tells whether all their points are."""
        def block(cell: Column, *moves: Column) -> Column:
            moves = moves or (F.lit(0),) * 3
            return F.struct(*[(F.floor(cell[a] / CELLS_PER_NEAR) + m).alias(a)
                              for a, m in zip(AXES, moves)])

        around = F.array(*[F.struct(*[F.lit(m).alias(a) for a, m in zip(AXES, (i, j, k))])
                           for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)])
        l = left.select(F.struct(*left.columns).alias("l"), block(F.col("cell")).alias("block"))
        r = right.select(F.struct(*right.columns).alias("r"), F.explode(around).alias("move"))
        r = r.select("r", block(F.col("r.cell"), *[F.col("move")[a] for a in AXES]).alias("block"))

        def gap(farthest: bool) -> Column:
            total = F.lit(0.0)
            for a in AXES:
                ends = [F.col(f"l.{a}_max") - F.col(f"r.{a}_min"),
                        F.col(f"r.{a}_max") - F.col(f"l.{a}_min")]
                apart = F.greatest(*ends) if farthest else \
                    F.greatest(-ends[0], -ends[1], F.lit(0.0))
                total = total + apart * apart
            return F.sqrt(total)

        pairs = l.join(r, "block").where(gap(False) <= self.chord)
        return pairs.select("l", "r", (gap(True) <= self.chord).alias("sure"))


def distance(left: str, right: str) -> Column:
    return F.sqrt(sum((F.pow(F.col(f"{left}.{a}") - F.col(f"{right}.{a}"), 2) for a in AXES),
                      F.lit(0.0)))


def cells_of(points: DataFrame, *sums: Column) -> DataFrame:
    """One row per cell with the box of its points and the given aggregates."""
    box = [f(a).alias(f"{a}_{name}") for a in AXES for name, f in (("min", F.min), ("max", F.max))]
    return points.groupBy("cell").agg(*box, *sums)


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node`` and ``least``, the smallest node that links lead to, for linked nodes.

    ``links`` has ``a`` and ``b``.  Each round every node takes the least label
    among its neighbours' and then that label's own, so that labels travel ever
    longer ways; chains across a continent take few rounds.
    """
    both = materialize(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = both.select(F.col("a").alias("node"), F.col("a").alias("least")).distinct()
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(
            F.min("least").alias("offered"))
        joined = labels.join(near, F.col("node") == F.col("a")).select(
            "node", "least", F.least("least", "offered").alias("new"))
        # Hook: whoever carries an old label learns the least that its carriers found.
        hooks = joined.groupBy(F.col("least").alias("old")).agg(F.min("new").alias("hook"))
        stepped = materialize(joined.join(hooks, F.col("least") == F.col("old")).select(
            "node", F.least("new", "hook").alias("least"),
            (F.least("new", "hook") < F.col("least")).alias("moved")), "labels")
        if stepped.where("moved").isEmpty():
            return stepped.select("node", "least")
        labels = stepped.select("node", "least")


def dense_cases(cases: DataFrame, grid: Grid, least: int) -> DataFrame:
    """The cases with at least ``least`` cases near them, themselves included."""
    cells = cells_of(cases, F.count(F.lit(1)).alias("n"))
    pairs = materialize(grid.near_cells(cells, cells).select(
        F.col("l.cell").alias("cell"), F.col("r.cell").alias("other"), F.col("r.n").alias("n"),
        "sure"), "case_cell_pairs")
    known = pairs.groupBy("cell").agg(F.sum(F.when(F.col("sure"), F.col("n")).otherwise(0))
                                      .alias("known"))
    marked = cases.join(known, "cell")
    # Cells short of cases have fewer than ``least`` themselves; their few
    # cases are compared with those of partly near cells.
    short = marked.where(F.col("known") < least).select("cell", "known", F.struct(
        "txn_id", *AXES).alias("own"))
    others = cases.select(F.col("cell").alias("other"), F.struct(*AXES).alias("point"))
    found = short.join(pairs.where("NOT sure").select("cell", "other"), "cell") \
        .join(others, "other").where(distance("own", "point") <= grid.chord) \
        .groupBy("own.txn_id").agg(F.count(F.lit(1)).alias("more"))
    late = short.select("own.txn_id", "known").join(found, "txn_id") \
        .where(F.col("known") + F.col("more") >= least).select("txn_id")
    columns = cases.columns
    return marked.where(F.col("known") >= least).select(*columns).unionByName(
        cases.join(late, "txn_id").select(*columns))


def fraud_hotspots_by_place(payments: DataFrame, near_km: float = NEAR_KM,
                            least_cases: int = LEAST_CASES, lat: str = "merch_lat",
                            lon: str = "merch_lon") -> DataFrame:
    """Hotspots with their ``cases``, ``payments`` and ``fraud_rate``.

    A hotspot holds the dense cases that a chain of near ones joins, and is
    named by the smallest ``txn_id`` among them.  It counts every case and
    payment near one of its dense cases, so one between two hotspots counts for
    both.  Rows that repeat an id count once; those without a label or position
    do not count.
    """
    grid = Grid(near_km)
    labelled = payments.where(F.col("is_fraud").isin(0, 1) & is_position(F.col(lat), F.col(lon)))
    rows = labelled.select("txn_id", "is_fraud", lat, lon).dropDuplicates(["txn_id"])
    placed = materialize(grid.place(rows, lat, lon).select("txn_id", "is_fraud", *AXES, "cell"),
                         "placed_payments")
    dense = materialize(dense_cases(placed.where("is_fraud = 1"), grid, least_cases),
                        "dense_cases")

    # All dense cases of a cell are near each other, so cells are the nodes.
    cells = cells_of(dense, F.min("txn_id").alias("first"))
    pairs = materialize(grid.near_cells(cells, cells).select(
        F.col("l.first").alias("a"), F.col("r.first").alias("b"), F.col("l.cell").alias("cell"),
        F.col("r.cell").alias("other"), "sure").where("a <= b"), "dense_cell_pairs")
    joined = smallest_reachable(pairs.where("sure"))
    # Partly near cells matter only between places that are still apart.
    apart = pairs.where("NOT sure").join(joined.toDF("a", "of_a"), "a") \
        .join(joined.toDF("b", "of_b"), "b").where("of_a <> of_b")
    points = dense.select("cell", F.struct(*AXES).alias("point"))
    touching = apart.join(points, "cell").join(
        points.toDF("other", "facing"), "other").where(distance("point", "facing") <= grid.chord) \
        .select("of_a", "of_b").distinct()
    all_links = pairs.where("sure").select("a", "b").unionByName(touching.toDF("a", "b"))
    hotspots = cells.join(smallest_reachable(all_links).toDF("first", "hotspot_id"), "first")
    hotspots = materialize(hotspots, "hotspot_cells")

    # Payments of a cell count together where some dense cell is near throughout.
    around = cells_of(placed, F.count(F.lit(1)).alias("payments"),
                      F.sum("is_fraud").alias("cases"))
    met = materialize(grid.near_cells(around, hotspots).select(
        F.col("l.cell").alias("cell"), F.col("l.payments").alias("payments"),
        F.col("l.cases").alias("cases"), F.col("r.hotspot_id").alias("hotspot_id"),
        F.col("r.cell").alias("other"), "sure"), "hotspot_surroundings")
    whole = met.groupBy("cell", "hotspot_id").agg(
        F.max("sure").alias("whole"), F.max("payments").alias("payments"),
        F.max("cases").alias("cases"))
    partly = whole.where("NOT whole").select("cell", "hotspot_id").join(
        met.select("cell", "hotspot_id", "other"), ["cell", "hotspot_id"])
    own = placed.select("cell", "txn_id", "is_fraud", F.struct(*AXES).alias("point"))
    single = partly.join(own, "cell").join(points.toDF("other", "facing"), "other") \
        .where(distance("point", "facing") <= grid.chord) \
        .groupBy("hotspot_id", "txn_id").agg(F.max("is_fraud").cast("long").alias("cases")) \
        .select("hotspot_id", F.lit(1).cast("long").alias("payments"), "cases")
    counted = whole.where("whole").select("hotspot_id", "payments", "cases").unionByName(single)
    return counted.groupBy("hotspot_id").agg(F.sum("cases").alias("cases"),
                                             F.sum("payments").alias("payments")) \
        .withColumn("fraud_rate", F.col("cases") / F.col("payments"))


# Expected result as DuckDB SQL over a view named card_txn_train.
FRAUD_HOTSPOTS_BY_PLACE_SQL = f"""
WITH RECURSIVE payments AS (
  SELECT DISTINCT txn_id, is_fraud, radians(merch_lat) AS lat, radians(merch_lon) AS lon
  FROM card_txn_train
  WHERE is_fraud IN (0, 1) AND merch_lat BETWEEN -90 AND 90 AND merch_lon BETWEEN -180 AND 180),
near AS (
  SELECT c.txn_id AS of_case, p.txn_id, p.is_fraud FROM payments c JOIN payments p
    ON 2 * {EARTH_RADIUS_KM} * asin(least(1, sqrt(pow(sin((c.lat - p.lat) / 2), 2)
       + cos(c.lat) * cos(p.lat) * pow(sin((c.lon - p.lon) / 2), 2)))) <= {NEAR_KM}
  WHERE c.is_fraud = 1),
dense AS (SELECT of_case FROM near GROUP BY of_case HAVING sum(is_fraud) >= {LEAST_CASES}),
links AS (SELECT of_case, txn_id FROM near
          WHERE of_case IN (FROM dense) AND txn_id IN (FROM dense)),
reached AS (
  SELECT of_case AS hotspot_id, of_case FROM dense
  UNION
  SELECT hotspot_id, txn_id FROM reached JOIN links USING (of_case)),
hotspots AS (SELECT of_case, min(hotspot_id) AS hotspot_id FROM reached GROUP BY of_case),
members AS (SELECT DISTINCT hotspot_id, txn_id, is_fraud FROM near JOIN hotspots USING (of_case))
SELECT hotspot_id, sum(is_fraud)::BIGINT AS cases, count(*) AS payments,
       sum(is_fraud) / count(*) AS fraud_rate
FROM members GROUP BY hotspot_id
"""
