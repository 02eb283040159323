"""Running zone totals of a report stream, and the average-speed fines they lead to.

A vehicle's totals are a fold in arrival order that never resets.  Each micro-batch
folds its reports as a prefix scan: they are cut into ranges by vehicle and arrival,
every range is summed up on its own, and a range starts from the totals of those
before it.  So a vehicle id that many vehicles share spreads over many tasks.  Across
batches the totals are kept in a table with one row per vehicle, which can be read
like any other, also while the job is stopped.

A report at least ``gap_s`` seconds behind its ``clock`` still enters the totals, but
its own update can't lead to a fine.  A session of qualifying updates is final once the
clock is ``2 * gap_s`` past its last one, because any later report that could still
join it would be late.  Until then its updates wait in a second table.

Everything a batch writes is replaced if the batch is delivered again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from roadwatch.functions.time import full_zone_mask, segment_bit, segment_set_string
from roadwatch.operators.alerts import stopped_reports
from roadwatch.operators.scans import gap_sessions
from roadwatch.schema import (
    ACCIDENTS_NAME, AVG_SPEED_FINE_COLUMNS, AVG_SPEED_FINES_NAME, AVG_SPEED_LIMIT, SESSION_GAP_S, STOP_SLIDE_S, VEHICLE_KEY, ZONE,
)
from roadwatch.session import written_once
from roadwatch.streaming.runner import run_each_batch
from roadwatch.streaming.tables import VersionedTable, upsert

K = list(VEHICLE_KEY)
TOTALS = "vid int, xway int, dir int, n long, spd_sum long, bits long, time1 int, time2 int"
# The best update of a vehicle and second: that with the greatest (time2, n).
WAITING = "vid int, xway int, dir int, time_s int, best struct<time2: int, n: long, time1: int, avg_spd: int>"


def arrival_order() -> list:
    return [F.col("recv_ts"), F.col("time_s"), F.col("pos").asc_nulls_last(), F.col("spd"), F.col("seg")]


# How each total is formed from those of stretches of reports.
SUMS = {"n": F.sum, "spd_sum": F.sum, "bits": F.bit_or, "time1": F.min, "time2": F.max}


def _over(window: Window | None = None, suffix: str = "") -> list:
    found = {name: how(name) for name, how in SUMS.items()}
    return [(c if window is None else c.over(window)).alias(name + suffix) for name, c in found.items()]


def _joined(*sides: str) -> list:
    """The totals of several stretches, told apart by the columns' suffixes, as one; a stretch may be missing."""
    def either(name: str) -> list:
        return [F.coalesce(name + side, F.lit(0).cast("long")) for side in sides]

    return [reduce(lambda a, b: a + b, either("n")).alias("n"), reduce(lambda a, b: a + b, either("spd_sum")).alias("spd_sum"),
            reduce(lambda a, b: a.bitwiseOR(b), either("bits")).alias("bits"),
            F.least(*["time1" + side for side in sides]).alias("time1"), F.greatest(*["time2" + side for side in sides]).alias("time2")]


def arrival_ranges(reports: DataFrame, zone: tuple[int, int] = ZONE) -> DataFrame:
    """The zone reports, each with its own totals and the ``range`` of vehicles and arrivals it lies in."""
    return (reports.where(F.col("spd").isNotNull() & F.col("seg").between(*zone))
            .select(*K, "time_s", "pos", "spd", "seg", "recv_ts", "clock", F.lit(1).cast("long").alias("n"),
                    F.col("spd").cast("long").alias("spd_sum"), segment_bit("seg", zone[0]).alias("bits"),
                    F.col("time_s").alias("time1"), F.col("time_s").alias("time2"))
            .repartitionByRange(*K, *arrival_order()).withColumn("range", F.spark_partition_id()))


def running_updates(ranged: DataFrame, totals: DataFrame) -> DataFrame:
    """Each zone report with its vehicle's totals after it, going on from ``totals``.

    ``ranged`` is a stored table of :func:`arrival_ranges`, since the ranges'
    numbers have to stay the same.
    """
    inside = Window.partitionBy(*K, "range").orderBy(*arrival_order()).rowsBetween(Window.unboundedPreceding, 0)
    # One row per vehicle and range.
    earlier = Window.partitionBy(*K).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (ranged.groupBy(*K, "range").agg(*_over()).select(*K, "range", *_over(earlier, "_before"))
              .join(totals.select(*K, *[F.col(c).alias(f"{c}_saved") for c in SUMS]), K, "left"))
    return (ranged.select(*K, "range", "time_s", "clock", *_over(inside, "_inside")).join(ranges, [*K, "range"])
            .select(*K, "time_s", "clock", *_joined("_inside", "_before", "_saved")))


class ZoneTotals:
    """The totals of every vehicle that a stream has seen in the zone, below ``path``."""

    def __init__(self, spark: SparkSession, path: str, zone: tuple[int, int] = ZONE):
        self.zone = zone
        self.table = VersionedTable(spark, f"{path}/totals", TOTALS, VEHICLE_KEY)

    def add(self, reports: DataFrame, batch_id: int, updates_path: str) -> DataFrame:
        """Take in a micro-batch; its updates are written to ``updates_path`` and returned."""
        with written_once(arrival_ranges(reports, self.zone), "arrival-ranges") as ranged:
            running_updates(ranged, self.table.read(before=batch_id)).write.mode("overwrite").parquet(updates_path)
        updates = reports.sparkSession.read.parquet(updates_path)
        latest = updates.groupBy(*K).agg(F.max("n").alias("n"), *[F.max_by(c, "n").alias(c) for c in ("spd_sum", "bits", "time1", "time2")])
        upsert(self.table, batch_id, latest)
        return updates

    def saved(self) -> DataFrame:
        """vid, xway, dir, n, time1, time2, spd_sum, segs of each vehicle."""
        return self.table.read().select(*K, "n", "time1", "time2", "spd_sum", segment_set_string("bits", *self.zone).alias("segs"))


def saved_total_differences(saved: DataFrame, reports: DataFrame, zone: tuple[int, int] = ZONE) -> DataFrame:
    """Vehicles whose saved totals differ from those of the reports: K, saved, recomputed."""
    lo, hi = zone
    fresh = (reports.where(F.col("spd").isNotNull() & F.col("seg").between(lo, hi)).groupBy(*K)
             .agg(F.count(F.lit(1)).alias("n"), F.min("time_s").alias("time1"), F.max("time_s").alias("time2"),
                  F.sum("spd").alias("spd_sum"), segment_set_string(F.bit_or(segment_bit("seg", lo)), lo, hi).alias("segs")))
    values = F.struct("n", "time1", "time2", "spd_sum", "segs")
    return (saved.select(*K, values.alias("saved")).join(fresh.select(*K, values.alias("recomputed")), K, "full")
            .where(~F.col("saved").eqNullSafe(F.col("recomputed"))))


def run_zone_running_stats(reports: DataFrame, path: str, checkpoint_path: str, zone: tuple[int, int] = ZONE) -> DataFrame:
    """Run the report stream to the end of its input; one update per zone report, in arrival order."""
    totals = ZoneTotals(reports.sparkSession, path, zone)
    run_each_batch(reports, lambda batch, batch_id: totals.add(batch, batch_id, f"{path}/updates/batch_id={batch_id}"), checkpoint_path, "append")
    return (reports.sparkSession.read.parquet(f"{path}/updates")
            .select(*K, "time_s", "n", "time1", "time2", "spd_sum", segment_set_string("bits", *zone).alias("segs")))


def qualifies(zone: tuple[int, int] = ZONE, limit: int = AVG_SPEED_LIMIT) -> F.Column:
    """Whether an update covers the zone at an average of at least ``limit``."""
    return (F.col("bits") == full_zone_mask(*zone)) & (F.expr("spd_sum div n") >= limit)


class AverageSpeedFines:
    """Issues a fine for each closed session of qualifying updates."""

    def __init__(self, spark: SparkSession, path: str, fines_path: str, zone: tuple[int, int] = ZONE, limit: int = AVG_SPEED_LIMIT,
                 gap_s: int = SESSION_GAP_S):
        self.path, self.fines_path, self.zone, self.limit, self.gap_s = path, fines_path, zone, limit, gap_s
        self.totals = ZoneTotals(spark, path, zone)
        self.waiting = VersionedTable(spark, f"{path}/waiting", WAITING, VEHICLE_KEY)

    def add(self, reports: DataFrame, batch_id: int) -> None:
        clock = reports.agg(F.coalesce(F.max(F.greatest("time_s", "clock")), F.lit(-1 << 31))).first()[0]
        updates = self.totals.add(reports, batch_id, f"{self.path}/updates/batch_id={batch_id}")
        on_time = F.coalesce(F.col("clock") < F.col("time_s").cast("long") + self.gap_s, F.lit(True))
        best = F.struct("time2", "n", "time1", F.expr("spd_sum div n").cast("int").alias("avg_spd"))
        new = updates.where(on_time & qualifies(self.zone, self.limit)).select(*K, "time_s", best.alias("best"))
        ticks = self.waiting.read(before=batch_id).unionByName(new).groupBy(*K, "time_s").agg(F.max("best").alias("best"))
        sessions = gap_sessions(ticks, K, "time_s", self.gap_s)
        ends = sessions.groupBy(*K, "session").agg(F.max("time_s").alias("end"), F.max("best").alias("last"))
        closed = F.col("end").cast("long") + 2 * self.gap_s <= F.lit(clock)
        with written_once(sessions.join(ends, [*K, "session"]), "sessions") as found:
            (found.where(closed & (F.col("time_s") == F.col("end"))).select(*K, "last.*").select(*AVG_SPEED_FINE_COLUMNS)
             .write.mode("overwrite").option("header", "false").csv(f"{self.fines_path}/batch_id={batch_id}"))
            self.waiting.update(batch_id, found, lambda _: found.where(~closed).select(*K, "time_s", "best"))


def run_avg_speed_fines(reports: DataFrame, path: str, fines_path: str, checkpoint_path: str) -> AverageSpeedFines:
    """Run the report stream to the end of its input, writing fines as headerless CSV below ``fines_path``."""
    fines = AverageSpeedFines(reports.sparkSession, path, fines_path)
    run_each_batch(reports, fines.add, checkpoint_path, "append")
    return fines


def read_fines(spark: SparkSession, fines_path: str) -> DataFrame:
    return (spark.read.schema(", ".join(f"{c} int" for c in AVG_SPEED_FINE_COLUMNS)).csv(fines_path)
            .select(*AVG_SPEED_FINE_COLUMNS))


class LateReportAudit:
    """Counts, per micro-batch, the reports that each alert leaves out as late.

    ``late_s`` is how far the clock was past the time until which the report
    would have counted.
    """

    def __init__(self, spark: SparkSession, path: str, zone: tuple[int, int] = ZONE, gap_s: int = SESSION_GAP_S):
        self.path, self.zone, self.gap_s = path, zone, gap_s
        self.totals = ZoneTotals(spark, path, zone)

    def add(self, reports: DataFrame, batch_id: int) -> None:
        updates = self.totals.add(reports, batch_id, f"{self.path}/updates/batch_id={batch_id}")
        until_gap = F.col("time_s").cast("long") + self.gap_s
        next_window = (F.floor(F.col("time_s") / STOP_SLIDE_S) + 1) * STOP_SLIDE_S
        in_zone = F.col("spd").isNotNull() & F.col("seg").between(*self.zone)
        missed = [(ACCIDENTS_NAME, stopped_reports(reports), next_window), ("tripspeedfines", reports.where(in_zone), until_gap),
                  (AVG_SPEED_FINES_NAME, updates.where(qualifies(self.zone)), until_gap)]
        late = reduce(DataFrame.unionAll, [rows.select(F.lit(alert).alias("alert"), (F.col("clock") - end).cast("int").alias("late_s"))
                                           for alert, rows, end in missed])
        (late.where("late_s >= 0").groupBy("alert", "late_s").agg(F.count(F.lit(1)).alias("n_reports"))
         .write.mode("overwrite").parquet(f"{self.path}/late/batch_id={batch_id}"))

    def by_batch(self) -> DataFrame:
        """batch_id, alert, late_s, n_reports."""
        return self.totals.table.spark.read.parquet(f"{self.path}/late")

    def total(self) -> DataFrame:
        return self.by_batch().groupBy("alert", "late_s").agg(F.sum("n_reports").alias("n_reports"))


def run_late_report_audit(reports: DataFrame, path: str, checkpoint_path: str) -> LateReportAudit:
    """Run the report stream to the end of its input, counting late reports."""
    audit = LateReportAudit(reports.sparkSession, path)
    run_each_batch(reports, audit.add, checkpoint_path, "append")
    return audit
