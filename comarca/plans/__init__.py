"""Batch jobs and reports on population, employment and deaths, built from the operators."""
