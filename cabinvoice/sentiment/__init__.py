"""Lexicon-based sentiment classifier, evaluation against gold labels, and rule-tuning tools."""
