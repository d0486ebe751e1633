"""End-to-end jobs. Every public function here takes ``(spark, tables_dir)``, reads the tables it
needs from ``tables_dir`` and returns the job's result as a DataFrame."""
