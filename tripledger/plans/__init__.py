"""Batch jobs that load bronze and keep the silver tables up to date."""
