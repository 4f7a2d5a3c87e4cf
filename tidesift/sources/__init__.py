"""Readers for source datasets, catalogs and logs."""
