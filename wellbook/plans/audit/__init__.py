"""Detect changes since the retained snapshot and merge reviewed changes into the baseline."""
