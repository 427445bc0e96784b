"""Reproducible inputs for trial loads: dirty feeds generated from clean tables, and referentially consistent samples."""
