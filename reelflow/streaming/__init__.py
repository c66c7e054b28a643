"""Structured Streaming versions of the log jobs.

:mod:`reelflow.streaming.jobs` starts the streaming queries over any stream of log
lines; :mod:`reelflow.streaming.reports` runs them over the log table of a data
folder and returns their results.
"""
