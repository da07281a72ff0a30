"""Small helpers: SQL expressions for Spark, and array routines that run inside tasks."""
