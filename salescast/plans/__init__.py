"""Jobs over a folder of delivered tables: each ``(spark, base_dir)`` function
returns a lazy DataFrame; the ``write_*`` / ``*_job`` functions store results."""
