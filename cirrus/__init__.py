"""cirrus: Spark jobs that turn nested weather-station feeds into checked, incrementally
maintained tables.

Subpackages:

* ``sources``   - reading and landing raw tables, seeds, CSV exports, catalog unions, spines.
* ``functions`` - column expressions (JSON leaves, numerals, URLs, hashes, geo, arithmetic).
* ``operators`` - generic DataFrame -> DataFrame operators (windows, reshaping, set
  operations, aggregates, data-quality checks, keyed incremental writes).
* ``plans``     - the weather models, marts, reports and the jobs that run them.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
