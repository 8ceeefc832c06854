"""Spark-native queries over an archive of daily gridded climate data.

The archive is described by tables: a listing of NetCDF files, their header
entries, the cells loaded from them, and requests for boxes and points.  The
package turns those tables into DataFrames of windows, series, tiles,
matrices, layer metadata, quality reports and climate indices.
"""

from climgrid.functions.grid import GRID, GridSpec

__all__ = ["GRID", "GridSpec"]
