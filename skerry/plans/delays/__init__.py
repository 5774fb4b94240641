"""Predict late arrivals from features available at take-off."""
