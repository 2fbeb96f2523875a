"""Spatial analysis of venues: grids, nearest neighbours, clusters and zones."""
