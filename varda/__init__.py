"""varda: applied machine-learning and data-cleaning jobs on Spark DataFrames.

The package is organised by role:

* ``varda.sources``    - reading raw tables, text exports, JSON payloads, model stores
* ``varda.functions``  - column expressions (text folding, flag parsing, calendar cycles, hashing)
* ``varda.operators``  - DataFrame operators (profiling, preprocessing, splits, series features,
  catalog matching, intent routing, neighbours, clustering, decomposition, learners, metrics)
* ``varda.plans``      - end-to-end jobs that read a folder of tables and return a DataFrame
* ``varda.streaming``  - Structured Streaming versions of the stateful jobs
"""

__all__ = ["session"]
