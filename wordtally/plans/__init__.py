"""End-to-end jobs.  Each ``job(spark, data_dir, ...)`` reads the tables it
needs from ``data_dir`` and returns a lazy DataFrame; writers are separate
steps so that a caller decides where results go."""
