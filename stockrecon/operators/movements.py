"""Reports over the movements of handling units, which arrive in numbered deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockrecon.config import WHITESPACE
from stockrecon.functions.text import clean_text, coerce_quantity

HOUR = 3600


def hour_of(moment: str) -> Column:
    """Start of the whole UTC hour, whatever the session's time zone."""
    micros = F.unix_micros(moment)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(HOUR * 1_000_000)))


def hourly_changes(moves: DataFrame) -> DataFrame:
    """What each delivery adds to each hour and quality: units, quantity and the latest move."""
    return (moves.groupBy("delivery", hour_of("moved_at").alias("window_start"), clean_text("GECQAL").alias("quality"))
            .agg(F.count("*").alias("units"), F.sum(coerce_quantity("GEQGEI")).alias("qty"),
                 F.max("moved_at").alias("latest")))


def moves_as_known(moves: DataFrame) -> DataFrame:
    """Units and quantity per hour and quality as they were known after each delivery.

    Totals only change with a delivery that brings rows, so one running total per hour and
    quality is worked out there, and each then repeated for the deliveries up to the next change.
    """
    changes = hourly_changes(moves)
    # One row per delivery: few enough to number in one task and to broadcast.
    deliveries = moves.select("delivery").distinct().withColumn(
        "place", F.row_number().over(Window.orderBy("delivery"))).withColumn("last", F.max("place").over(Window.partitionBy()))
    line = Window.partitionBy("window_start", "quality").orderBy("delivery")
    known = changes.join(F.broadcast(deliveries), "delivery").select(
        "window_start", "quality", F.sum("units").over(line).alias("units"), F.sum("qty").over(line).alias("qty"),
        "place", F.coalesce(F.lead("place").over(line) - 1, "last").alias("until"))
    known = known.withColumn("place", F.explode(F.sequence("place", "until")))
    return known.join(F.broadcast(deliveries.select("place", "delivery")), "place").select(
        "delivery", "window_start", "quality", "units", "qty")


def movement_sessions(moves: DataFrame, gap_seconds: int = HOUR) -> DataFrame:
    """Runs of movements of one article at one site with at most ``gap_seconds`` between them.

    Movements in the same stretch of ``gap_seconds`` on the clock always belong together, so each
    stretch is summed up first. An article then has one row per stretch however busy it is,
    and only the gaps between stretches decide where a session ends.
    """
    gap = gap_seconds * 1_000_000
    at = F.unix_micros("moved_at")
    stretches = (moves.groupBy(clean_text("GECART").alias("article"), clean_text("GECDPO").alias("site"),
                               (at - F.pmod(at, F.lit(gap))).alias("stretch"))
                 .agg(F.min(at).alias("first"), F.max(at).alias("last"), F.count("*").alias("moves"),
                      F.sum(coerce_quantity("GEQGEI")).alias("qty")))
    line = Window.partitionBy("article", "site").orderBy("stretch")
    begins = F.coalesce(F.col("first") - F.lag("last").over(line) > gap, F.lit(True))
    numbered = stretches.withColumn("begins", begins).withColumn("session", F.count_if("begins").over(line))
    return numbered.groupBy("article", "site", "session").agg(
        F.timestamp_micros(F.min("first")).alias("started_at"), F.timestamp_micros(F.max("last")).alias("ended_at"),
        F.sum("moves").alias("moves"), F.sum("qty").alias("qty")).drop("session")


def restated_hours(changes: DataFrame) -> DataFrame:
    """Every publication of hourly totals, given the :func:`hourly_changes` of all deliveries.

    An hour is over with the first delivery after which some move is at or past its end. Its
    totals are published then, and again with each later delivery that adds to them.
    """
    so_far = Window.orderBy("delivery")
    # One row per delivery and one per hour: few enough to order in one task.
    last_over = (changes.groupBy("delivery").agg(F.max("latest").alias("latest"))
                 .withColumn("latest", F.max("latest").over(so_far))
                 .select((hour_of("latest") - F.expr("INTERVAL 1 HOUR")).alias("window_start"), "delivery"))
    hours = changes.select("window_start", F.lit(None).cast("int").alias("delivery")).distinct()
    over = (last_over.unionByName(hours)
            .withColumn("over_with", F.min("delivery").over(Window.orderBy(F.desc("window_start"))))
            .where("delivery IS NULL AND over_with IS NOT NULL").drop("delivery"))
    line = Window.partitionBy("window_start", "quality").orderBy("delivery")
    totals = changes.join(over, "window_start").select(
        "window_start", "quality", F.greatest("delivery", "over_with").alias("delivery"),
        F.sum("units").over(line).alias("units"), F.sum("qty").over(line).alias("qty"))
    # Deliveries up to the one that ends the hour share its publication, which has all their rows.
    published = totals.groupBy("window_start", "quality", "delivery").agg(
        F.max("units").alias("units"), F.max_by("qty", "units").alias("qty"))
    return published.select("window_start", "quality", F.row_number().over(line).alias("version"),
                            "delivery", "units", "qty")


def nearest_moves(units: DataFrame, moves: DataFrame) -> DataFrame:
    """The movement that reported each unit's last move: same article and site, nearest in time
    and at most an hour away; among equally near ones the lowest ``move_id``.

    Each movement is laid into its own hour and the two beside it, so a unit meets all it may
    match in its own hour. There two sorted passes find the last movement before the unit and the
    first one after it; a busy article is spread over its hours, and no pairs are formed.
    """
    hour = 3_600_000_000
    at = F.unix_micros("moved_at")

    def placed(table: DataFrame, unit_id: str, move_id: str) -> DataFrame:
        keys = [F.btrim(name, F.lit(WHITESPACE)).alias(name) for name in ("GECART", "GECDPO")]
        return (table.where("GECART IS NOT NULL AND GECDPO IS NOT NULL AND moved_at IS NOT NULL")
                .select(*keys, at.alias("at"), F.expr(unit_id).cast("long").alias("unit_id"),
                        F.expr(move_id).cast("long").alias("move_id"), F.floor(at / hour).alias("hour")))

    laid = placed(moves, "NULL", "move_id").withColumn("hour", F.explode(F.sequence(F.col("hour") - 1, F.col("hour") + 1)))
    near = Window.partitionBy("GECART", "GECDPO", "hour")
    move = F.when(F.col("move_id").isNotNull(), F.struct("at", "move_id"))

    def latest(time_order: Column) -> Column:
        # At the same time movements come before units, and the lowest move_id comes last.
        line = near.orderBy(time_order, F.desc_nulls_last("move_id"))
        return F.last(move, ignorenulls=True).over(line.rowsBetween(Window.unboundedPreceding, Window.currentRow))

    beside = placed(units, "unit_id", "NULL").unionByName(laid).select(
        "unit_id", "at", F.array(latest(F.asc("at")), latest(F.desc("at"))).alias("moves"))
    ranked = F.transform("moves", lambda m: F.when(m.isNotNull(), F.struct(
        F.abs(m["at"] - F.col("at")).alias("apart"), m["move_id"].alias("move_id"), m["at"].alias("at"))))
    return (beside.where("unit_id IS NOT NULL").select("unit_id", "at", F.array_min(ranked).alias("move"))
            .where(F.col("move.apart") <= hour).dropDuplicates(["unit_id"])
            .select("unit_id", "move.move_id", F.timestamp_micros("at").alias("unit_moved_at"),
                    F.timestamp_micros("move.at").alias("move_moved_at")))
