"""Ready-made jobs over a folder of Parquet tables.

Every function here takes ``(spark, tables_dir)`` and returns a DataFrame. The
folder holds one ``<name>.parquet`` per table (``bank_transactions``,
``colour_votes``, ``tweet_records``, ``tweet_index``, ``issue_pages``,
``issue_sources``, ``issue_offsets``).
"""
