"""Training-data operators: formatting, mixing, fingerprints, extraction,
token counts, near-duplicates, toxicity, packing, web archives and quality.

Every operator takes and returns DataFrames or columns.  Nothing else in the
library imports this package.
"""
