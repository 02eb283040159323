"""Event time and segment-set helpers."""

from pyspark.sql import Column, functions as F


def event_time(time_s: Column | str = "time_s") -> Column:
    """Timestamp of an event given in whole seconds from the start of the period."""
    col = F.col(time_s) if isinstance(time_s, str) else time_s
    return F.timestamp_seconds(col.cast("long"))


def segment_bit(seg: Column | str, lo: int) -> Column:
    """One bit per zone segment, so set union becomes bitwise or."""
    col = F.col(seg) if isinstance(seg, str) else seg
    return F.call_function("shiftleft", F.lit(1).cast("long"), (col - F.lit(lo)).cast("int"))


def segment_set_string(bits: Column | str, lo: int, hi: int) -> Column:
    """The segments of a zone bit set, ascending, joined by commas."""
    col = F.col(bits) if isinstance(bits, str) else bits
    present = F.transform(
        F.sequence(F.lit(lo), F.lit(hi)),
        lambda s: F.when(F.call_function("shiftright", col, (s - F.lit(lo)).cast("int")).bitwiseAND(F.lit(1)) == 1, s.cast("string")),
    )
    return F.array_join(present, ",")


def full_zone_mask(lo: int, hi: int) -> int:
    """Bit set holding every segment of the zone."""
    return (1 << (hi - lo + 1)) - 1
