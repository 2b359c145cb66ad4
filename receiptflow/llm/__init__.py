"""Training-data preparation: cleaning, deduplication, mixing and packing of text corpora.

Every operator takes DataFrames and returns DataFrames; each module also has a job of
`(spark, data_dir)` that applies its operator to a whole table. Nothing else in the library
depends on this subpackage.
"""
