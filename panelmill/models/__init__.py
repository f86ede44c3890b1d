"""Regression and PCA models, fitted from aggregate statistics and applied as column expressions."""
