"""Declared source schemas, table scans, the versioned warehouse store and CSV files."""
