"""Flower species classification from specimen measurements and photos."""
