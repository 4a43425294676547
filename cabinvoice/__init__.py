"""Airline feedback analytics on Apache Spark.

Loads crowd judgements of tweets from CSV exports, classifies tweets with a word lexicon and phrase
rules, evaluates both the classifier and the annotators, and publishes dashboard reports.
"""

__version__ = "0.1.0"
