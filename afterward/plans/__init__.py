"""Batch jobs. Each composes operators, publishes its outputs to a ``Store`` and is safe to rerun."""
