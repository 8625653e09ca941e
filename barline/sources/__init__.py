"""Readers and writers: landed bar files, the wide export, CSV, forecasts and metrics."""
