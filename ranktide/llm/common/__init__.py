"""Shared operator utilities: document columns, Arrow text batches, n-grams and model fitting."""
