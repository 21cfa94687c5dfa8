"""Named jobs: each is a function of ``(spark, data_dir)`` that returns a DataFrame.

``data_dir`` is a folder of Parquet tables (``customer_feed``,
``batch_tracker``, ``phone_plan``).  Jobs that keep tables write them to a
fresh folder under the session's shared checkpoint folder and return what
they read back.
"""
