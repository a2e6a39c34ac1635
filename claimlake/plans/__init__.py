"""Layers and reports, each a job of (spark, root) over the tables of a data root."""
