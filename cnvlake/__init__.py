"""Annotation and analysis of copy-number variant (CNV) calls on Apache Spark."""

__version__ = "0.1.0"
