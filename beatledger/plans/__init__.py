"""The batch jobs, by topic.

Every job takes a session and ``data``, a folder of Parquet tables or a path for each table, and returns
a DataFrame. Jobs that store something also take ``output_dir``.
"""
