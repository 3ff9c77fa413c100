"""Named jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder of Parquet tables named after the source tables
(``patient_visits.parquet`` ...).  Jobs that persist results write into a new
folder under the session's work root (see :mod:`graphloom.session`).
"""
