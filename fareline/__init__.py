"""fareline: taxi-trip warehouse, incremental refresh, checks, questions and streams on Spark.

The library is a set of ``DataFrame -> DataFrame`` building blocks (``functions``,
``operators``, ``sources``), the models and questions composed from them (``plans``),
Structured Streaming jobs (``streaming``) and entry points that run a whole job
over a folder of input tables (``jobs``).
"""

__all__ = ["session", "tables"]
