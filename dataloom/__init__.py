"""dataloom: warehouse-operations jobs written as Spark DataFrame plans.

The package watches warehouse tables for row-count anomalies, reports approval
status and user activity, links permit records to registered projects through
ranked match rules, mines SQL execution logs for statements, lineage and job-flow
graphs, and turns raw permit document text into typed fields.

Sub-packages:

* ``sources``   -- table, file and JDBC readers and writers
* ``functions`` -- column expressions (text cleaning, numbers, codes)
* ``operators`` -- reusable relational building blocks (newest row per key,
  bounded broadcast, de-duplication by id)
* ``plans``     -- the jobs themselves, one module per domain
* ``streaming`` -- Structured Streaming versions of the incremental jobs
"""

__all__ = ["session"]
