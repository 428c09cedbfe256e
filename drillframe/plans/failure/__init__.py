"""Predict drilling failures from four drilling features using a random forest."""
