"""Operators over record DataFrames: numbering, joins to small tables, positions,
summaries, flush batching, regrouping and checks."""
