"""Composable ``DataFrame -> DataFrame`` steps, grouped by subject.

* :mod:`reelflow.operators.logs` - line validity, level and message, error codes;
* :mod:`reelflow.operators.plays` - play parsing and per-play reports;
* :mod:`reelflow.operators.catalog` - price cleaning, null and duplicate profiles;
* :mod:`reelflow.operators.viewing` - the catalog join and genre, year and country
  reports;
* :mod:`reelflow.operators.binge` - pauses between plays and binge reports;
* :mod:`reelflow.operators.recommend`, :mod:`reelflow.operators.churn` - titles to
  suggest to viewers, and who is likely to leave;
* :mod:`reelflow.operators.sequence` - the per-user play order, split for users
  with very many plays.
"""
