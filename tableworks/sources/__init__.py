"""Readers: files and catalog tables (``files``), HTTP on executors (``rest``),
landed CSV files and zip archives (``landed``)."""
