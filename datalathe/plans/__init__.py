"""Ready-made jobs over the input tables. Each job takes ``(spark, base_dir)``
(plus optional output folders), reads the tables it needs under their
declared schemas and returns its result as a DataFrame."""
