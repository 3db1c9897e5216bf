"""Text preprocessing for language-model training: deduplication, scoring, filtering, mixing and encoding.

All operators take DataFrames and follow these conventions.

* Documents have an integer ID column and a text column, by default ``doc_id`` and ``text``. Null text
  is treated as empty. Null IDs are allowed and sort last.
* Rows with the same ID and text are duplicates of one document. Rows with the same ID but
  different text are distinct documents.
* Extra columns are allowed under any name. Operators that add columns pass them through
  unchanged, but overwrite any that share a name with an output column.
* Empty input produces an empty result with the usual schema.
* Intermediate results are written to ``spark.checkpoint.dir``, so losing an executor reruns only its own tasks.
* Each task holds a few megabytes of text in memory at a time, or a single document if that is larger.
"""
