"""slotwise: compute-cluster utilization analytics on Apache Spark.

The library turns batch-scheduler snapshot logs (queue polls and host polls,
one text line per row) plus a hand-kept queue catalog into daily usage
tables, host inventories and utilization trends.  Every operator is a plain
function from DataFrames to DataFrames built on Spark's own functions, so
Catalyst plans, prunes and distributes the work.

Layout:
    functions/  column expressions (tokenizing, numbers, epochs, sizes)
    sources/    readers and writers for log files, catalogs and result tables
    operators/  table-level operators (ingest, host blocks, aggregations)
    plans/      end-to-end jobs over a folder of input tables
    streaming/  Structured Streaming versions of the ingest and usage jobs
"""

__version__ = "0.1.0"
