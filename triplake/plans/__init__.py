"""Plans: the layered pipeline and one job function per query, each ``(spark, data_dir)``."""
