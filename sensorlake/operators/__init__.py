"""Batch operators that take DataFrames and return a DataFrame.

They accept both raw and cleaned samples and treat NaN and infinite values as missing readings.
"""
