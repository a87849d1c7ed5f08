"""Dataset pipelines and chart tables composed from the operators."""
