"""Demand models: input encoding, training, scoring and experiments."""
