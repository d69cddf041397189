"""Operators for preparing large text corpora for language-model training:
duplicate and repeat removal, toxicity and URL filters, similarity search,
token accounting, source mixing, sharding and sequence packing.  Each module
holds one operator and its ready-made job over a folder of Parquet tables."""
