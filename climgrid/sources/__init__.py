"""Readers for the archive's tables and for NetCDF files."""
