"""tierflow: a layered (bronze, silver, gold) retail profit pipeline on stock Apache Spark.

The package is organised by the kind of function it holds:

* ``tierflow.functions`` - ``Column -> Column`` cleansers and parsers (names, phones, dates, money).
* ``tierflow.operators`` - ``DataFrame -> DataFrame`` table operators (deduplication, Type 1 and
  Type 2 dimensions, enrichment, aggregates, reports, data-quality checks, sketches, models).
* ``tierflow.sources`` - landing-file readers and writers (CSV, XLSX, JSON).
* ``tierflow.plans`` - jobs that own all I/O: catalog layers and tables, staged overwrites,
  the bronze, silver and gold refreshes, incremental and restartable runs.
* ``tierflow.streaming`` - Structured Streaming versions of the fact, gold and dimension jobs.
"""

__version__ = "0.1.0"
