"""Imputation, forecasting and anomaly detection models for trips.

Each model trains on aggregates computed by Spark, so iterations never rescan the bronze layer.
"""
