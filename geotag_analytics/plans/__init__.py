"""Whole jobs: read the input tables from a data folder, run operators, write outputs.

Every job function takes ``(spark, data_dir)``; ``data_dir`` holds one Parquet
table per input (``complaint_reports``, ``reports_lite``, ``report_updates``).
Jobs pin the session to UTC and keep stored tables under the session's shared
storage folder (see ``geotag_analytics.session``).
"""
