"""graphloom: build property graphs from relational extracts with Spark.

The library turns raw extract tables into typed node and edge tables driven by a
mapping (entities, properties, keys and relationships), keeps that mapping as a
metagraph of plain tables, profiles tables to propose such a mapping, and answers
graph questions with ordinary DataFrame joins and aggregations.

Subpackages:

* ``sources``   reading extracts and mapping documents, graph snapshots on storage
* ``functions`` reusable column expressions (names, dates, ordering, JSON)
* ``operators`` DataFrame-to-DataFrame building blocks (nodes, edges, profiling ...)
* ``plans``     named jobs that compose operators over a folder of tables
* ``streaming`` Structured Streaming jobs that keep nodes and edges up to date
"""

__version__ = "0.1.0"
