"""Writers: files, catalog tables and dataset copies (``files``), and merges
into stored tables (``tables``)."""
