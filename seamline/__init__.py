"""seamline: order books, stock ledgers and tailor allocation for a garment
workshop, expressed as Spark DataFrame jobs.

Layout:

* ``seamline.sources``   typed readers and writers for the shop's tables, the
  roster CSV and order workbooks, and the import jobs built on them.
* ``seamline.functions`` Column-level helpers (text cleanup, garment
  classification, rupiah formatting, chat-link encoding).
* ``seamline.operators`` DataFrame -> DataFrame building blocks: finance,
  stock, workforce, validation, change batches, scoring and team planning.
* ``seamline.streaming`` Structured Streaming jobs over the ledgers.
* ``seamline.plans``     end-to-end jobs of ``(spark, root)`` that read the
  tables under ``root`` and return (and where asked, write) a result.
"""

__version__ = "0.1.0"
