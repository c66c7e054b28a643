"""Batch and streaming analytics for a video service's server log and title catalog.

The library turns raw log lines into typed play and error records, reports log
health and catalog quality, ranks genres and titles by watch time, detects binge
viewing from the pauses between a user's plays, and exports the enriched plays as a
partitioned Parquet warehouse.  Every step is a Spark DataFrame transformation built
from built-in expressions, so Catalyst plans it and the work runs on the executors.

Layout:

* ``reelflow.functions`` - column expressions for the log, timestamp, price and CSV
  text formats;
* ``reelflow.sources`` - readers for log and catalog text, and the Parquet and text
  sinks;
* ``reelflow.operators`` - composable ``DataFrame -> DataFrame`` steps;
* ``reelflow.plans`` - whole reports over a folder of input tables, and the jobs
  that can be launched by name (``python -m reelflow``);
* ``reelflow.streaming`` - the incremental versions that follow a growing log.
"""

__version__ = "0.1.0"
