"""Analyses implemented as DataFrame transformations. None depends on the current time."""
