"""Unused barcode inventory: allocation, reporting and demand forecasting."""
