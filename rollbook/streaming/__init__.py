"""Streaming jobs that update tables incrementally as rows arrive, instead of nightly.

Each ``follow_*`` function takes a streaming DataFrame and returns a writer; the caller sets the
trigger and starts it. Rows may arrive out of order and late data is never dropped, so there are no
watermarks. State is therefore kept in warehouse tables, where it uses no executor memory. Those
tables are partitioned by day, or partitioned by year and bucketed, and a micro-batch reads and
rewrites only the days or years that it has rows for.

A table is written either by its stream or by batch loads, and rejects writes from the other. Skip
a streamed source in the nightly refresh until :func:`rollbook.streaming.jobs.retire_streams`
switches its tables back to batch loads.
"""
