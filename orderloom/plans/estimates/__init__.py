"""Approximate metrics from sketches and samples, with known error and far lower cost than exact computation."""
