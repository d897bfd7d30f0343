"""Data-driven zoning: Voronoi cells around start points, clipped to a boundary and merged into zones."""
