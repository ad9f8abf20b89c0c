"""aulamart: a Spark-native dimensional mart of student activity on learning platforms.

The library loads landing CSV exports into an all-text RAW layer, types and cleans
them, builds a star schema with gap-free ordered surrogate keys, and answers
filter-and-aggregate questions over it, all with built-in Spark DataFrame operations.

Modules:

* ``activity``   -- the RAW schema and the student-activity star, described as data.
* ``model``      -- frozen specs for dimensions and fact options.
* ``functions``  -- column expressions: strict casts, sentinel recodes, CSV line parsing.
* ``operators``  -- reusable DataFrame operators: ordered keys, dimensions, lookups,
                    skew-aware joins, fact building, star queries.
* ``sources``    -- landing-area readers and the table store (provision, append, publish).
* ``plans``      -- the jobs and analyses, each a function of (spark, tables_dir).
* ``streaming``  -- Structured Streaming ingest of the landing area.
"""

__all__ = ["activity", "model"]
