"""roadwatch: road-traffic alerting and text analytics on Apache Spark.

Position reports from an instrumented highway network are turned into speed
fines, average-speed fines over a monitored zone and accident alerts, in batch
over stored tables and continuously with Structured Streaming.  Free-text
operator logs are tokenised and counted.  Every operator is a function from
DataFrames to a DataFrame, so Catalyst plans the whole job.
"""

from roadwatch.schema import REPORT_COLUMNS, VEHICLE_KEY, ZONE

__all__ = ["REPORT_COLUMNS", "VEHICLE_KEY", "ZONE"]
