"""Exploratory, segmentation and operating-model analyses of deduplicated, median-imputed data."""
