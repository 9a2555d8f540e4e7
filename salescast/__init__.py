"""salescast: cleaning, forecasting and reporting on panels of monthly sales, on Spark.

Subpackages:

* ``functions``  -- column expressions (parsing, months, CSV fields, growth)
* ``sources``    -- table readers, CSV line parsing, CSV files, storage helpers
* ``operators``  -- DataFrame -> DataFrame building blocks
* ``plans``      -- jobs over a folder of delivered tables, and their writers
* ``streaming``  -- continuous and incremental maintenance of the clean table
"""

__version__ = "0.1.0"
