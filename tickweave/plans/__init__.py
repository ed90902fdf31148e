"""Named jobs: each takes (spark, data_dir) and returns its result DataFrame.

``data_dir`` is a folder holding the feed's tables as ``<name>.parquet``.
Jobs that must write (topic folders, the trade table, streaming sinks) write
under a fresh run folder inside the session's ``spark.checkpoint.dir`` and
return the table they wrote, read back.
"""
