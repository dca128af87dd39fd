"""End-to-end jobs. Each takes ``(spark, root)``, reads the shop's tables
under ``root`` with their fixed schemas and returns the result DataFrame;
jobs whose purpose is to produce a next table state or a plan also write it
to a new folder under the session's checkpoint root.

Reports that depend on the calendar take ``as_of``; its default is a fixed
planning date so that reruns of the registered reports are reproducible."""

AS_OF = "2025-07-01"
