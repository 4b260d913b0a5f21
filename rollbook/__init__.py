"""Rollbook: a school district's student, attendance and assessment warehouse on Spark."""

__version__ = "0.1.0"
