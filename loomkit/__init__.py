"""loomkit: Spark jobs for logs, text, relationships, versioned cells and node trees.

Layout:

- ``loomkit.functions``: column expressions (field splitting, base names, checks).
- ``loomkit.sources``: line tables, text and whole-file readers, positional fields.
- ``loomkit.sinks``: delimited text writers and output generations.
- ``loomkit.operators``: global positions and running sums, top-k, group maxima,
  checked lookup joins, skew-split pairs, frequent-item summaries.
- ``loomkit.plans``: the jobs per domain, each as DataFrame functions plus a
  ``(spark, folder)`` query over the Parquet tables of a folder.
- ``loomkit.streaming``: Structured Streaming forms of the jobs and their
  per-batch publishers.
- ``loomkit.session``: session settings, shared checkpoint folder, shuffle sizing.
"""

__version__ = "0.1.0"
