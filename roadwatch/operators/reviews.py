"""Second looks at vehicles and fines: pass speeds by distance, doubtful vehicle ids, accident warnings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from roadwatch.operators.alerts import K, accidents, speed_fines, zone_reports
from roadwatch.functions.time import full_zone_mask
from roadwatch.operators.scans import gap_sessions
from roadwatch.schema import AVG_SPEED_LIMIT, SESSION_GAP_S, ZONE

FEET_PER_MILE = 5280
WARNING_REACH_FT = 5 * FEET_PER_MILE


def zone_pass_speeds(reports: DataFrame, zone: tuple[int, int] = ZONE, limit: int = AVG_SPEED_LIMIT,
                     gap_s: int = SESSION_GAP_S) -> DataFrame:
    """Per zone pass, the mean reported speed and the speed from distance over time, both truncated.

    The distance rule uses the pass's reports with a position; ``dist_spd`` is
    null where they span no time.  ``avg_fined`` and ``dist_fined`` tell
    whether each rule would fine the pass.
    """
    placed_at = F.when(F.col("pos").isNotNull(), F.col("time_s"))
    ticks = zone_reports(reports, zone).groupBy(*K, "time_s").agg(
        F.count(F.lit(1)).alias("n"), F.sum("spd").alias("spd_sum"), F.bit_or("bit").alias("bits"),
        F.min("pos").alias("low"), F.max("pos").alias("high"), F.max(placed_at).alias("placed_at"))
    passes = gap_sessions(ticks, K, "time_s", gap_s).groupBy(*K, "session").agg(
        F.min("time_s").alias("time1"), F.max("time_s").alias("time2"),
        (F.bit_or("bits") == full_zone_mask(*zone)).alias("covered"),
        F.sum("n").alias("n"), F.sum("spd_sum").alias("spd_sum"),
        (F.max("high").cast("long") - F.min("low")).alias("feet"),
        (F.max("placed_at").cast("long") - F.min("placed_at")).alias("seconds"))
    return (passes.withColumn("avg_spd", F.expr("spd_sum div n").cast("int"))
            .withColumn("dist_spd", F.expr(f"(3600 * feet) div nullif({FEET_PER_MILE} * seconds, 0)"))
            .select(*K, "time1", "time2", "covered", "avg_spd", "dist_spd",
                    (F.col("covered") & (F.col("time1") < F.col("time2")) & (F.col("avg_spd") >= limit)).alias("avg_fined"),
                    (F.col("covered") & F.coalesce(F.col("dist_spd") >= limit, F.lit(False))).alias("dist_fined")))


def vehicle_id_overlaps(reports: DataFrame, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """Periods in which one vehicle id was on two trips at once, with the speed fines they put in doubt.

    Trip starts, trip ends and fines are first summed per (vid, second), so the
    ordered sweep over an id is bounded by the time span, not by its reports.
    """
    ticks = reports.select(*K, "time_s").distinct()
    trips = (gap_sessions(ticks, K, "time_s", gap_s).groupBy(*K, "session")
             .agg(F.min("time_s").cast("long").alias("time1"), F.max("time_s").cast("long").alias("time2")))
    none = F.lit(0).cast("long")
    # A trip counts from its first second up to the second after its last one.
    changes = trips.select("vid", F.explode(F.array(
        F.struct(F.col("time1").alias("t"), F.lit(1).cast("long").alias("change")),
        F.struct((F.col("time2") + 1).alias("t"), F.lit(-1).cast("long").alias("change")))).alias("c")).select("vid", "c.*")
    fines = speed_fines(reports).select("vid", F.col("time_s").cast("long").alias("t"), none.alias("change"),
                                        F.lit(1).cast("long").alias("fine"))
    seconds = (changes.withColumn("fine", none).unionByName(fines)
               .groupBy("vid", "t").agg(F.sum("change").alias("change"), F.sum("fine").alias("fines")))
    order = Window.partitionBy("vid").orderBy("t")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swept = (seconds.withColumn("trips", F.sum("change").over(so_far)).withColumn("until", F.lead("t").over(order))
             .withColumn("starts", (F.col("trips") >= 2) & (F.coalesce(F.lag("trips").over(order), none) < 2)))
    runs = swept.withColumn("run", F.max(F.when(F.col("starts"), F.col("t"))).over(so_far)).where("trips >= 2")
    return (runs.groupBy("vid", "run")
            .agg((F.max("until") - 1).cast("int").alias("time2"), F.max("trips").alias("max_trips"), F.sum("fines").alias("n_fines"))
            .select("vid", F.col("run").cast("int").alias("time1"), "time2", "max_trips", "n_fines"))


def accident_warnings(reports: DataFrame, reach_ft: int = WARNING_REACH_FT) -> DataFrame:
    """Reports of vehicles heading for a standing accident, with the feet left to the nearest one.

    The road is cut into cells of the reach.  Each accident is listed, for each
    second it stands, in its own cell and in the one before it, so a report
    meets all accidents within reach with one lookup on equal keys.  A list
    holds distinct positions of two cells, which bounds its size.
    """
    onward = F.when(F.col("dir") == 0, 1).when(F.col("dir") == 1, -1)
    cell = F.floor(F.col("pos") / reach_ft)
    standing = (accidents(reports).select("xway", "dir", "pos", "time1", "time2").distinct()
                .withColumn("onward", onward).where("onward IS NOT NULL")
                .withColumn("time_s", F.explode(F.sequence("time1", "time2")))
                .withColumn("cell", F.explode(F.array(cell, cell - F.col("onward"))))
                .groupBy("xway", "dir", "time_s", "cell").agg(F.collect_set("pos").alias("accidents")))
    gaps = F.transform("accidents", lambda a: (a.cast("long") - F.col("pos")) * F.col("onward"))
    return (reports.where("pos IS NOT NULL").select("time_s", "vid", "xway", "dir", "seg", "pos", cell.alias("cell"))
            .join(standing, ["xway", "dir", "time_s", "cell"]).withColumn("onward", onward)
            .withColumn("gap_ft", F.array_min(F.filter(gaps, lambda g: g.between(1, reach_ft))).cast("int"))
            .where("gap_ft IS NOT NULL").select("time_s", "vid", "xway", "dir", "seg", "pos", "gap_ft"))
