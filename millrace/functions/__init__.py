"""Spark SQL expression builders. They return strings, so declarations need no SparkSession."""
