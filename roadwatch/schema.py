"""Schemas and the default thresholds of the alert jobs."""

from pyspark.sql import types as T

# Columns of a typed position report, in feed order.
REPORT_FIELDS = ("time_s", "vid", "spd", "xway", "lane", "dir", "seg", "pos")
# The stored table adds the collector's receive time.
REPORT_COLUMNS = REPORT_FIELDS + ("recv_ts",)

# A vehicle is identified per expressway and direction.
VEHICLE_KEY = ("vid", "xway", "dir")

# Default thresholds of the alerts.
SPEED_LIMIT = 90          # mph, inclusive, for a speed fine
ZONE = (52, 56)           # monitored segments, inclusive, for average-speed fines
AVG_SPEED_LIMIT = 60      # mph, inclusive, for a zone average
SESSION_GAP_S = 31        # seconds; reports further apart start a new session
STOP_WINDOW_S = 120       # sliding window length for the accident check
STOP_SLIDE_S = 30         # sliding window step
STOP_MIN_REPORTS = 4      # stopped reports needed in one window
SEGMENT_FEET = 5280       # length of a segment

REPORT_SCHEMA = T.StructType(
    [T.StructField(name, T.IntegerType(), True) for name in REPORT_FIELDS]
    + [T.StructField("recv_ts", T.TimestampType(), True)]
)

# Reports of a live stream also tell the greatest event time received before them,
# by which each report is judged late or not; null for the first.
STREAM_SCHEMA = T.StructType([*REPORT_SCHEMA.fields, T.StructField("clock", T.IntegerType(), True)])

# Alert layouts; the order is the column order of the headerless CSV outputs.
SPEED_FINE_COLUMNS = ("time_s", "vid", "xway", "seg", "dir", "spd")
AVG_SPEED_FINE_COLUMNS = ("time1", "time2", "vid", "xway", "dir", "avg_spd")
ACCIDENT_COLUMNS = ("time1", "time2", "vid", "xway", "seg", "dir", "pos")

# Output names of the alert job.
SPEED_FINES_NAME = "speedfines"
AVG_SPEED_FINES_NAME = "avgspeedfines"
ACCIDENTS_NAME = "accidents"
