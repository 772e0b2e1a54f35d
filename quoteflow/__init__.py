"""quoteflow: daily market-quote extraction, keyed history upserts and price-band alerts on Spark.

The package turns landed vendor responses (JSON text) and a bulk end-of-day bar feed into a typed
history table kept current by keyed upserts, and reports symbols whose latest close falls outside a
configured price band, in batch or with Structured Streaming. Every transformation is a built-in
DataFrame expression, so the same plans serve a watchlist of seven symbols or a whole market.

Layout:
    schema       declared input and history schemas
    functions    column expressions (parsing, typing, keys, messages)
    sources      scans of landed responses, the feed, companies, rules; the quote-service source
    operators    bar resolution, typing, upserts, band checks, data-quality reports
    sinks        history/staging/quarantine/outbox tables on Parquet, and the JDBC warehouse loader
    plans        end-to-end jobs, each a function of (spark, tables_dir)
    streaming    incremental load and alert jobs built on foreachBatch
"""

__version__ = "0.1.0"
