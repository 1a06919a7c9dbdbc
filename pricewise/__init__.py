"""pricewise: Spark-native analysis and forecasting of many daily price series at once.

The package turns raw end-of-day bars, trade prints and CSV deliveries into
clean bar tables, technical indicators (SMA and RSI), per-series linear and
random-forest models, time-ordered backtests, error metrics, next-step
forecasts and storage-format reports.  Every operator takes and returns Spark
DataFrames; no series data is collected to the driver.

Layout:

* ``sources``   - table readers with declared schemas, the raw CSV feed parser,
                  stand-in bars built from line items.
* ``functions`` - reusable column expressions (NaN handling, RSI pieces, dates).
* ``operators`` - DataFrame -> DataFrame building blocks (current bars,
                  indicators, labels, splits, resampling, quality reports).
* ``models``    - per-series linear least squares and random forest.
* ``plans``     - whole jobs over a folder of tables, each taking
                  ``(spark, root)`` and returning a DataFrame.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"


def _ship_with_tasks() -> None:
    """Pickle this package's functions by value, so Python tasks need no installed copy."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_tasks()
