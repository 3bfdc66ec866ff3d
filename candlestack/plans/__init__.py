"""Composite jobs built from the operators: reports, forecasting, merges."""
