"""Sinks: staged writes and catalog tables replaced, appended or merged."""
