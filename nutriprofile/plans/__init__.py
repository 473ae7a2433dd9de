"""Jobs and reports, each a function of (spark, data_dir) returning a DataFrame.

``data_dir`` is a folder holding the input tables as ``<name>.parquet``.
Writing jobs keep their tables under the session's warehouse folder (see
``nutriprofile.session``).
"""
