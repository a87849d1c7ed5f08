"""Readers for landed data and the chart-file sink."""
