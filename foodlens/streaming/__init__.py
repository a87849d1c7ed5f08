"""Incremental pipelines: the latest analysis per country kept up to date as
records land, and payloads parsed as they are fetched."""
