"""marketframe: market time-series analytics as Spark DataFrame operators.

Ticks, candles and raw candle payloads for any number of symbols become clean bars,
rolling indicators, rule-based signals, per-symbol least-squares forecasts, forecast
error reports and trade-ledger analytics (sizing, exits, profit and loss, fill
reconciliation). Every operator is a ``DataFrame -> DataFrame`` function that chains
with ``DataFrame.transform``; nothing is collected to the driver.

Subpackages:

* ``functions`` - column expressions (rounding, safe division, time parsing) and the
  closed-form two-feature least-squares solution.
* ``sources`` - declared-schema table readers, candle payload decoders, forecast log
  parser, workbook import and the table sinks.
* ``operators`` - cleaning, bars, indicators, signals, grid sizing, ledger, orders,
  risk, regression and forecast evaluation.
* ``plans`` - one function per named query, ``(spark, tables_dir) -> DataFrame``, and
  the multi-step jobs that write their tables.
* ``streaming`` - Structured Streaming versions of tick collection, bars, payload
  ingestion, signals and exit alerts.
"""

__version__ = "0.1.0"
