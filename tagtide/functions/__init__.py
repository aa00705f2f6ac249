"""Column expressions for text, timestamps, coordinates and JSON lines, using Spark built-ins."""
