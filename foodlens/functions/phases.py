"""Helpers for phase-classification analyses."""

from pyspark.sql import Column, functions as F


def classify_source(title: Column) -> Column:
    """``IPC`` when the analysis title contains ``Acute`` (case-sensitive),
    otherwise ``CH``; a missing title counts as CH."""
    return F.when(title.contains("Acute"), F.lit("IPC")).otherwise(F.lit("CH"))


def phase_3plus(phase_3: Column, phase_4: Column, phase_5: Column) -> Column:
    """People in phase 3 or worse; null when any term is null."""
    return phase_3 + phase_4 + phase_5
