"""Training-data preparation: text extraction, filtering, deduplication,
tokenisation and packing of documents, as Spark jobs.

Every operator takes a DataFrame and the names of its key and text columns and
returns a new DataFrame with the key and the operator's own columns.  Other
input columns are never read, so they may carry any name.
"""
