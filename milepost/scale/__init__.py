"""Skew-resistant utilities for data dominated by a single device, trip or location.

A standard window, percentile or self-join sends all rows for a key to one task. These helpers
produce the same exact results while distributing a hot key across many tasks.
"""
