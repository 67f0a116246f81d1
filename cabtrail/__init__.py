"""PySpark batch and streaming jobs for a taxi fleet's GPS feed."""
