"""Structured Streaming versions of the jobs.

Operators take a streaming DataFrame and return one; the runner writes it to
an exactly-once file sink with its own checkpoint.  Event time is taken from
every report before any filter, so moving traffic advances the clock for the
accident and zone alerts too.
"""
