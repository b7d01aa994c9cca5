"""Exploratory analysis, classification and model comparison for tissue samples labelled with a diagnosis."""
