"""starwright: a PySpark dimensional-warehouse library.

It turns normalized order tables into star schemas (calendar and descriptive
dimensions with repeatable surrogate keys, facts summed to a declared grain),
answers sales reports over them, drills across fact tables without double
counting, keeps type 2 history of a dimension from a change log, and checks
constraints and star-to-source agreement.  Every step is a DataFrame plan that
Spark distributes; no row is processed in Python.

Subpackages:

* ``sources``   -- declared schemas, scans, the versioned warehouse store, CSV.
* ``functions`` -- column expressions: calendar attributes, collation, slices.
* ``operators`` -- generic operators: keys, dimensions, facts, star queries,
  drill-across, SCD2, constraint checks and reconciliation.
* ``plans``     -- the sales and shipment marts and the shipper history, as
  jobs of ``(spark, source_dir)``.
* ``streaming`` -- Structured Streaming versions of the incremental loads.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
