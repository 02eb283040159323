"""Alerts that stay right while report files land in any order.

A file can bring reports that are older than those already judged.  After each
micro-batch only what its reports can change is worked out again:

* speed fines never change, so those of new reports are added;
* an accident window is recomputed if a new report of a standing vehicle lies in it;
* a vehicle's running zone totals change from its earliest new zone report on, and
  fines up to one session gap before it may end differently, so fines are
  recomputed from there.  Totals of earlier hours come from a table, not from the
  reports.

The results replace what stood in the alerts table before, so alerts are added,
changed or withdrawn.  Everything a batch writes is replaced if the batch is
delivered again after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from roadwatch.functions.time import event_time
from roadwatch.operators import alerts, feed
from roadwatch.schema import (
    ACCIDENT_COLUMNS, ACCIDENTS_NAME, AVG_SPEED_FINE_COLUMNS, AVG_SPEED_FINES_NAME, REPORT_FIELDS, SESSION_GAP_S,
    SPEED_FINE_COLUMNS, SPEED_FINES_NAME, STOP_SLIDE_S, STOP_WINDOW_S, VEHICLE_KEY,
)
from roadwatch.streaming.runner import run_each_batch
from roadwatch.streaming.tables import VersionedTable

K = list(VEHICLE_KEY)
PERIOD_S = 3600
REPORTS = ", ".join(f"{name} int" for name in REPORT_FIELDS)
TOTALS = "vid int, xway int, dir int, period long, n long, spd_sum long, bits long, time1 int"
# ``at`` is the start of an accident's window or the end of a fined session.
ALERTS = "alert string, vid int, xway int, dir int, at long, line string"


def read_landing_files(spark: SparkSession, folder: str, files_per_batch: int = 1000) -> DataFrame:
    """Lines of text files as they land below a folder, each file whole in one micro-batch."""
    lines = (spark.readStream.option("lineSep", "\n").option("recursiveFileLookup", "true")
             .option("maxFilesPerTrigger", files_per_batch).text(folder))
    return lines.select(F.col("_metadata.file_path").alias("file"), F.lit(None).cast("int").alias("line_no"),
                        F.col("value").alias("line"))


def period(time_col: str = "time_s") -> F.Column:
    return F.floor(F.col(time_col) / PERIOD_S)


def _lines(rows: DataFrame, name: str, columns: tuple[str, ...], at: str) -> DataFrame:
    return rows.select(F.lit(name).alias("alert"), *K, F.col(at).cast("long").alias("at"), F.concat_ws(",", *columns).alias("line"))


class AlertKeeper:
    """The three alert outputs of all report files that have landed, below ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.totals = VersionedTable(spark, f"{self.path}/zone_totals", TOTALS, VEHICLE_KEY)
        self.alerts = VersionedTable(spark, f"{self.path}/alerts", ALERTS, VEHICLE_KEY)

    def _history(self, batch_id: int, since: int | None) -> DataFrame:
        """Reports up to this batch, from the period of ``since`` on, or none; other periods' files are not read."""
        reports = self.spark.read.schema(f"{REPORTS}, batch_id long, period long").parquet(f"{self.path}/reports")
        wanted = F.lit(False) if since is None else F.col("period") >= since // PERIOD_S
        return reports.where((F.col("batch_id") <= batch_id) & wanted)

    def _accidents(self, batch_id: int, new: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The windows with new standing reports, and the accidents in them."""
        window = F.window(event_time("time_s"), f"{STOP_WINDOW_S} seconds", f"{STOP_SLIDE_S} seconds")
        windows = (alerts.stopped_reports(new).select(*K, window.alias("w"))
                   .select(*K, F.unix_seconds("w.start").alias("at")).distinct().persist())
        reports = self._history(batch_id, windows.agg(F.min("at")).first()[0]).join(windows.select(*K).distinct(), K, "left_semi")
        found = (alerts.stop_windows(reports).where("stationary").withColumn("pos", F.col("min_pos"))
                 .join(windows.withColumnRenamed("at", "win_start"), [*K, "win_start"], "left_semi"))
        return windows, _lines(found, ACCIDENTS_NAME, ACCIDENT_COLUMNS, "win_start")

    def _zone_fines(self, batch_id: int, new: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The vehicles with new zone reports and the time from which their fines may change, and these fines."""
        since = (alerts.zone_reports(new).groupBy(*K)
                 .agg((F.min(F.col("time_s").cast("long")) - SESSION_GAP_S).alias("since")).persist())
        reports = (self._history(batch_id, since.agg(F.min("since")).first()[0]).join(since, K)
                   .where(F.col("period") >= period("since")))
        before = (self.totals.read().join(since, K).where(F.col("period") < period("since")).groupBy(*K)
                  .agg(*[F.sum(c).alias(f"{c}_before") for c in ("n", "spd_sum")], F.bit_or("bits").alias("bits_before"),
                       F.min("time1").alias("time1_before")))
        none = F.lit(0).cast("long")
        updates = alerts.zone_running_stats(reports).join(before, K, "left").select(
            *K, "time_s", "time2", F.least("time1", "time1_before").alias("time1"),
            *[(F.col(c) + F.coalesce(f"{c}_before", none)).alias(c) for c in ("n", "spd_sum")],
            F.col("bits").bitwiseOR(F.coalesce("bits_before", none)).alias("bits"))
        fines = alerts.fines_of_updates(updates).join(since, K).where("time2 >= since")
        return since, _lines(fines, AVG_SPEED_FINES_NAME, AVG_SPEED_FINE_COLUMNS, "time2")

    def add(self, lines: DataFrame, batch_id: int) -> None:
        """Take in the files of one micro-batch and bring all alerts up to date."""
        lines = lines.persist()
        rejected = feed.rejected_files(lines).persist()
        feed.quarantined_lines(lines, rejected).write.mode("overwrite").parquet(f"{self.path}/quarantine/batch_id={batch_id}")
        (feed.accepted_reports(lines, rejected).select(*REPORT_FIELDS).withColumn("period", period())
         .write.mode("overwrite").partitionBy("period").parquet(f"{self.path}/reports/batch_id={batch_id}"))
        rejected.unpersist()
        lines.unpersist()

        new = self.spark.read.schema(REPORTS).parquet(f"{self.path}/reports/batch_id={batch_id}")
        (_lines(alerts.speed_fines(new), SPEED_FINES_NAME, SPEED_FINE_COLUMNS, "time_s").select("alert", "line")
         .write.mode("overwrite").parquet(f"{self.path}/speed_fines/batch_id={batch_id}"))

        sums = alerts.zone_reports(new).withColumn("period", period()).groupBy(*K, "period").agg(
            F.count(F.lit(1)).alias("n"), F.sum("spd").alias("spd_sum"), F.bit_or("bit").cast("long").alias("bits"), F.min("time_s").alias("time1"))
        self.totals.update(batch_id, sums, lambda old: old.unionByName(sums).groupBy(*K, "period").agg(
            F.sum("n").alias("n"), F.sum("spd_sum").alias("spd_sum"), F.bit_or("bits").alias("bits"), F.min("time1").alias("time1")))

        windows, accidents = self._accidents(batch_id, new)
        since, fines = self._zone_fines(batch_id, new)

        def revised(standing: DataFrame) -> DataFrame:
            others = standing.where(F.col("alert") == ACCIDENTS_NAME).join(windows, [*K, "at"], "left_anti")
            earlier = (standing.where(F.col("alert") == AVG_SPEED_FINES_NAME).join(since, K, "left")
                       .where("since IS NULL OR at < since").drop("since"))
            return others.unionByName(earlier.select(others.columns)).unionByName(accidents).unionByName(fines)

        self.alerts.update(batch_id, windows.select(*K).unionByName(since.select(*K)), revised)
        windows.unpersist()
        since.unpersist()

    def standing(self) -> DataFrame:
        """All alerts that stand now: alert, line."""
        speeding = self.spark.read.schema("alert string, line string").parquet(f"{self.path}/speed_fines")
        return speeding.select("alert", "line").unionByName(self.alerts.read().select("alert", "line"))


def keep_alerts(lines: DataFrame, path: str, checkpoint_path: str) -> DataFrame:
    """Run a stream of report files to the end of its input; returns the alerts that stand then."""
    keeper = AlertKeeper(lines.sparkSession, path)
    run_each_batch(lines, keeper.add, checkpoint_path, mode="append")
    return keeper.standing()
