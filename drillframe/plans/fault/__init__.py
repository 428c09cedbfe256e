"""Predict equipment faults from temperature and pressure using logistic regression."""
