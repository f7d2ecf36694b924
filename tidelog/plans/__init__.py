"""Packaged jobs, each a function of (spark, store folder) returning a DataFrame."""
