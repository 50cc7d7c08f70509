"""epiledger: Spark jobs for an epidemic case feed and a relief-supply ledger.

The package turns raw inputs (message-topic dumps, saved feed pages, a fetch
log of history documents and a log of consumer-offset commits) into the
analytic tables a dashboard reads: national totals, province and city
snapshots, the national trend, imported-case rankings and per-item stock
balances.  Every transform is a DataFrame -> DataFrame function, so the same
code runs as a batch job over a table dump and inside Structured Streaming.

Layout:
    sources/    readers for tables, topics and page archives
    functions/  Column-expression helpers (JSON numbers, local dates, keys)
    operators/  DataFrame transforms (decode, latest-per-key, aggregates, ...)
    plans/      named jobs that read tables and compose operators
    streaming/  Structured Streaming jobs with replay-safe keyed sinks
    sinks/      keyed Parquet tables, topic publishing, console output
"""

__all__ = ["session", "schemas"]
