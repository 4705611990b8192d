"""fieldwork: Spark-native batch and streaming analytics for city incident reports,
book n-gram counts, song catalogues, intraday trade bars and passenger manifests.

The package is organised by role:

* ``fieldwork.sources``   - declared schemas, raw-text parsers, readers and writers
* ``fieldwork.functions`` - column expressions (dates, text, codes, labels)
* ``fieldwork.operators`` - reusable DataFrame -> DataFrame building blocks
* ``fieldwork.plans``     - the end-to-end jobs, one module per workload
* ``fieldwork.streaming`` - Structured Streaming versions of the incremental jobs

Every job is declared with the DataFrame API so that Catalyst can prune
columns, push filters into the Parquet scan and plan partial aggregation.
"""

__version__ = "0.1.0"
