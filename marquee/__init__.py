"""marquee: governed campaign, cost and audit analytics on Spark.

The library is organised by what a data team runs:

* ``sources``   -- reading declared tables, file areas, incremental pulls and exports
* ``functions`` -- column-level helpers (exact ratios, zone-free time, text, policies)
* ``operators`` -- DataFrame-in / DataFrame-out building blocks per domain
* ``plans``     -- end-to-end jobs over a folder of tables, one per report
* ``streaming`` -- Structured Streaming versions of ingest, detection and quota jobs

Every operator is expressed with the DataFrame / SQL API so Catalyst can prune,
push down and plan it; Python runs on executors only where a caller-supplied
function (model calls, deliveries) or per-key streaming state requires it.
"""

__version__ = "0.1.0"
