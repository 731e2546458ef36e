"""snaphist: turn repeated "what is current now" snapshots into a queryable history.

A feed that only ever shows what is happening now (road incidents, outages,
closures) is polled repeatedly. This package, built on Spark DataFrames,

* reads landed poll bodies and flattens their nested JSON records,
* merges each poll into a history table holding one validity interval per
  incident key (first seen, first poll that no longer listed it),
* answers interval questions over that history: what is open now, how many
  incidents of each class were active at noon each day, and which ones were
  open, and where, every six hours.

Subpackages:

``functions``  column expressions (text normalisation, parsing, time, formatting)
``sources``    readers and writers: poll bodies, the legacy CSV archive, HTML map pages
``operators``  DataFrame -> DataFrame operators: flatten, merge, replay, intervals, audits
``plans``      the end-to-end jobs (import, ingest, reports, full refresh)
``streaming``  Structured Streaming ingest with checkpointed per-batch merges
"""

__version__ = "0.1.0"
