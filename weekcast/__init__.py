"""weekcast: weekly residual-alpha feature engineering and walk-forward forecasting on Spark.

The package turns landed price bars, a security master, macro observations with
vintages and search-interest exports into weekly panels, rolling features, a
52-week beta / residual-alpha target and walk-forward linear models, for many
series at once.  Every operator is a ``DataFrame -> DataFrame`` function keyed
by series columns, so the work partitions by series and scales with both the
number of rows and the number of series.

Layout:

* ``functions``  column expressions (week labels, NaN handling, safe ratios)
* ``sources``    readers and writers (bars, macro, search exports, CSV, stages)
* ``operators``  resampling, as-of, alignment, windows, diagnostics, folds, models
* ``plans``      composite jobs (weekly series, panel, features, training, dashboard)
* ``streaming``  incremental maintenance of weekly tables from landed bars
"""

__version__ = "0.1.0"
