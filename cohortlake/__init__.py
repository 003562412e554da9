"""cohortlake: a longitudinal education data warehouse built on PySpark.

Staged school, student, staff and postsecondary extracts are conformed through
a per-year code crosswalk, versioned into effective-dated dimensions, resolved
into fact and bridge tables, and summarized and validated, all as DataFrame
plans that Catalyst optimizes and Spark distributes.

Layout:
  sources/    reading staged extracts, CSV ingest, bulk copy, table sinks
  functions/  column expressions shared by every job (code keys, dates, flags)
  operators/  reusable DataFrame operators (crosswalk, temporal joins, versions)
  plans/      the warehouse jobs: dimensions, facts, bridges, reports, checks
  streaming/  incremental loading of newly arriving data collections
"""

__version__ = "0.1.0"
