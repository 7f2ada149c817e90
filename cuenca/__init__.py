"""cuenca: Spark jobs that turn raw aviation, car-rental and web-store extracts into
typed tables, and answer the business and data-quality questions asked of them.

Layers:

* ``cuenca.functions``  column expressions (parsing, cleaning, labelling)
* ``cuenca.operators``  DataFrame -> DataFrame building blocks (filters, lookups,
  aggregates, top-k, profiles, graph and learning operators)
* ``cuenca.sources``    readers, sinks and catalog tables
* ``cuenca.plans``      the curation pipelines and business queries of each domain
* ``cuenca.streaming``  incremental versions of the pipelines on Structured Streaming
* ``cuenca.jobs``       runnable jobs ``job(spark, data_dir)`` over a folder of tables
"""

__version__ = "0.1.0"
