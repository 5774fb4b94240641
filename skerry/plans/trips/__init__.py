"""Exploratory analysis of bike-share trips and stations."""
