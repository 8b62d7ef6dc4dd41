"""Incident-impact analysis of request logs on Spark.

The library compares the incident days of a request log with the same weekdays of up to
eight earlier weeks, builds tolerance bands for traffic volume, latency percentiles, error
rate and response size, flags request keys that fall well outside them, and rolls the
flags up into an impact score per customer instance (or per datacenter and instance).

Every step is a DataFrame transformation on built-in Spark functions:

* ``sources``    readers and validators for request logs, work state and the directory
* ``functions``  column expressions (bucketing, safe division, flag parsing, period labels)
* ``operators``  building blocks: calendar, buckets, activity, profiles, bands, flags, scores
* ``plans``      composed jobs that read a table folder and return report DataFrames
* ``streaming``  Structured Streaming jobs that keep buckets and state current
"""

from impactlens.config import Grain, ImpactConfig

__all__ = ["Grain", "ImpactConfig"]
