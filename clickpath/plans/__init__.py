"""End-to-end analyses.  Each ``*_job(spark, base, ...)`` reads the stored
tables under ``base`` and returns the result DataFrame; the functions they
wrap take DataFrames, so the same logic runs on a catalog table or a
cleaned log."""
