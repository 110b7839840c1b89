"""feedwright: turn messy JSON-lines exports into typed, checked tables with Spark.

Subpackages:

* :mod:`feedwright.functions` – column functions (JSON paths, validity, casts, dates, text folding)
* :mod:`feedwright.sources` – feed readers, staging, versioned target tables, CSV export
* :mod:`feedwright.operators` – DataFrame operators (key audits, joins, constraints, ids, sketches)
* :mod:`feedwright.plans` – the receipts model and its jobs
* :mod:`feedwright.streaming` – continuous ingestion of the receipts feed
"""
