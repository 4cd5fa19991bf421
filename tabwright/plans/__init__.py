"""End-to-end jobs over a folder of housing tables; each is a function of ``(spark, folder)``."""
