"""gateflow: order-item tracking for made-to-order production, as Spark jobs.

Order items pass four approval gates (materials, technical acceptance,
production, delivery), may be sent to rework, and are archived once
delivered.  Every job here is a function from DataFrames (or table folders)
to DataFrames, so a whole shop's history is processed at once, in parallel,
instead of one contract at a time.

Sub-packages:

* ``functions``  column expressions (text keys, dates, deadline classes).
* ``sources``    table readers, including CSV export folders.
* ``operators``  relational building blocks (facet filters, keep-first,
                 keyed updates, upserts) and sinks.
* ``plans``      the jobs: monitors, reports, indicators, quality checks,
                 command processing, import and mirror synchronisation.
* ``streaming``  Structured Streaming versions of the jobs that follow
                 growing inputs.
"""

__version__ = "0.1.0"
