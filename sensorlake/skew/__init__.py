"""Skew-aware windows, quantiles and joins that stay parallel in the presence of hot keys.

A logger with a default ID can put a third of the fleet's samples under one vehicle or trip.
Plain aggregations tolerate this skew because Spark partially aggregates before the shuffle.
Windows and joins do not, so jobs use the implementations in this package.
"""
