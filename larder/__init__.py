"""Larder: an order and catalogue warehouse for a delivery shop, built on Spark DataFrames."""

__version__ = "0.2.0"
