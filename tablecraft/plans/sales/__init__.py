"""Cleaning, incremental maintenance and analysis of a property sale register."""
