"""estrella: a Spark-native builder for a retail star-schema warehouse.

The library turns normalised operational tables (orders, order lines, payments,
web sessions, survey answers and their lookups) into a staging layer of wide,
flattened tables and then into a Kimball-style warehouse of dimensions with
gapless surrogate keys and facts that reference them.  On top of the raw layer
it offers reporting, data-quality and streaming jobs.

Everything is expressed with the DataFrame API so that Catalyst can push
filters and projections into the scans and pick join strategies at run time.

Sub-packages:

* ``sources``   -- declared raw schemas, table readers with file-order capture,
                   layer writers and the row-count audit.
* ``functions`` -- column-level helpers: projections, renames, strict and
                   lenient timestamp parsing, label normalisation.
* ``operators`` -- reusable DataFrame operators: order-aware de-duplication,
                   gapless surrogate keys, lookup joins, hierarchy walks,
                   connected components.
* ``plans``     -- the retail model: staging tables, dimensions, facts, the
                   staging and warehouse jobs, and reporting queries.
* ``streaming`` -- Structured Streaming jobs over arriving raw rows.
"""

from estrella.sources.tables import ORD

__all__ = ["ORD"]
