"""Fit and score one model per farm for the whole fleet in a single Spark job. Models are stored as DataFrame rows."""
