"""Predictive models of customer behaviour.

Models evaluated on a holdout period train only on orders before the cutoff and return actuals alongside
their predictions.
"""
