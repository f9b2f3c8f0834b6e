"""Cleaning, reporting and auditing of public housing programme records on Apache Spark."""
