"""lendwise: credit-risk scoring jobs for loan listing extracts, written for Spark.

Subpackages:

* ``sources``    – reading extract tables and CSV drops.
* ``functions``  – Column expressions (labels, feature parsing, log loss).
* ``operators``  – DataFrame-to-DataFrame building blocks (validation, split,
  scoring, ranking metrics, model fitting, listing and event state).
* ``plans``      – whole jobs composed from operators (ingest, training run,
  report).
* ``streaming``  – Structured Streaming versions of the ingest, scoring and
  status-feed jobs, with checkpointed, exactly-once sinks.
"""

__version__ = "0.1.0"
