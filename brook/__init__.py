"""brook: event-stream analytics for an online shop, built on Spark DataFrames.

Jobs decode app-event messages from a topic, validate and deduplicate them,
join them to payments, users, products and exchange rates, and aggregate them
over tumbling, sliding and session windows.  Every transformation is a plain
DataFrame plan, so the same code runs on batch tables and on Structured
Streaming inputs.

Layout:
    sources    reading tables, topic-shaped records, landing folders
    functions  column expressions (payload decoding, text and time helpers)
    operators  reusable multi-step operators (dedup, top-k, as-of and interval
               joins, sessions, change-log merges, connected components, ...)
    plans      the named jobs, one function of (spark, data_dir) each
    streaming  checkpointed streaming jobs and idempotent sinks
"""

__version__ = "0.1.0"
