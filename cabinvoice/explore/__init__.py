"""Exploratory queries on the feedback table, for verifying report figures."""
