"""Models built from historical data, each trained, saved, reloaded and scored on Spark."""
