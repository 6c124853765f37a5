"""Analyses over Spark DataFrames; every operator returns a lazy DataFrame."""
