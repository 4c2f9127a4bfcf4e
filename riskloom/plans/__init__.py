"""Jobs and reports.

Jobs are ``run_*`` functions that take DataFrames, settings and an output directory. Reports are functions
that take ``(spark, data_dir)`` and run on the standard tables in that directory with default settings.
"""
