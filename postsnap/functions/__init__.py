"""Column-level functions: handles, times and text."""
