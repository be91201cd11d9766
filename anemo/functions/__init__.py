"""Column expressions over whole tables or streams, built from Spark built-ins."""
