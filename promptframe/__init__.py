"""DataFrame-in, DataFrame-out jobs for language-model serving and evaluation data.

The package turns conversations and question sets into request tables, drives a
user-supplied model backend over them, extracts reasoning, tool calls and answers
from stored outputs, grades and compares evaluation runs, and analyses request,
token, cache, routing and profiler logs in batch or as streams.

Layout:

* ``functions`` - Column expressions (answer extraction, token counts, hashing).
* ``operators`` - DataFrame -> DataFrame operators, grouped by the data they handle.
* ``sources`` - readers and writers for the file layouts these jobs meet.
* ``plans`` - the registered jobs: each reads named tables from a folder and
  composes operators.
* ``streaming`` - Structured Streaming forms of the log and chunk jobs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
