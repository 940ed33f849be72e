"""Schemas of the supported datasets: column names, types, roles and vocabularies."""
