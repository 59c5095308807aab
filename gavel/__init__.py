"""gavel: consolidate art-auction results from vendor feeds into one master table on Spark.

Subpackages:

* ``gavel.functions`` — column expressions that clean prices, lots, sale dates,
  sizes and JSON payloads, and the fuzzy token test used for matching;
* ``gavel.sources`` — the message topic (Kafka or a Parquet dump), record tables in
  legacy and typed form, snapshot tables and the warehouse;
* ``gavel.operators`` — ingest, matching, merging, deduplication and reports, each
  a DataFrame → DataFrame function;
* ``gavel.plans`` — the ingest run and the jobs over stored tables;
* ``gavel.streaming`` — continuous staging of a growing topic.
"""

__version__ = "0.1.0"
