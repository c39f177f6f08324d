"""tillstream: retail invoice lines from shop exports to a star-schema warehouse, on Spark.

Exports (CSV and workbooks) land as bronze lines with lineage, are curated
into typed, deduplicated and classified silver lines, and load a star
schema (date, product, customer and country dimensions plus line-level
sales facts) with stable surrogate keys. Quality checks, audits and revenue
reports run over the result. Every step is a DataFrame transformation that
Spark plans and distributes.
"""

__version__ = "0.1.0"
