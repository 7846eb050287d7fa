"""Jobs bound to the tables of one data folder: each takes ``(spark, folder)``."""
