"""Starcellar: an incremental star-schema warehouse for a wholesale sales feed, built on PySpark."""
