"""Profile, clean, summarise and model wide, dirty tables with PySpark."""

__version__ = "0.1.0"
