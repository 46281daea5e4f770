"""Cleaning steps and reports of each dataset, composed from the operators."""
