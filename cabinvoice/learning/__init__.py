"""Models trained on the feedback data with Spark MLlib."""
