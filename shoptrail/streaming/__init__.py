"""Structured Streaming jobs over the ad topic and the action feed.

Each job is a class that can be started, stopped and resumed. The named queries at the end of each
module take ``(spark, data_dir)``, replay the archived logs through a job and return its result.
"""
