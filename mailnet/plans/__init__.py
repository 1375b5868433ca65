"""Jobs that read mail tables from a folder and write their results."""
