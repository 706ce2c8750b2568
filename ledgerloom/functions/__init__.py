"""Typing and cleansing rules as Spark SQL expressions."""
