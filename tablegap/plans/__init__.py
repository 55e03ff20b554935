"""Utilities that keep DataFrame plans short, fault-tolerant and robust to data skew."""
