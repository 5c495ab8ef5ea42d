"""basketry: market-basket analysis on Apache Spark.

From invoice lines (a table or CSV export files) or a live till message log, basketry builds
baskets, item dictionaries and inverted indexes, finds the sets of products that are often
bought together, derives association rules, and keeps such results current as new data
arrives. Every job is a Spark DataFrame plan, so the same code runs on a laptop or a cluster.

Packages:
    sources    readers for invoice tables, CSV export folders and the till message log
    functions  column expressions shared by the jobs (dates, codes, CSV fields, text layouts)
    operators  table-level building blocks: dictionaries, tidsets, baskets, mining, rules
    sinks      text and table writers
    plans      end-to-end jobs over a folder of tables
    streaming  Structured Streaming jobs over the till message log
"""

__version__ = "0.1.0"
