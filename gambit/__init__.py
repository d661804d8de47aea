"""Spark jobs that profile, summarise and model a table of labelled chess positions.

Everything is expressed with the DataFrame API and MLlib so that Catalyst plans
the work and it scales with the cluster. Subpackages:

- ``functions``: column expressions (score parsing, labels, keyed splits).
- ``sources``: table readers, CSV readers and writers, landed-CSV parsing.
- ``operators``: reusable DataFrame -> DataFrame building blocks.
- ``plans``: complete jobs over the position, game and feed tables.
- ``streaming``: Structured Streaming versions of the incremental jobs.
"""
