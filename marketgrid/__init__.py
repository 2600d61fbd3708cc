"""Monthly food-service market indices per district, built on Spark.

The package turns business-licence, resident and pension registers into three
monthly marts (establishment counts, residents, wages) and six district indices
(density, catchment population, purchasing power, activity, year-over-year
change and category balance), each published raw and as a percentage of a
stored baseline.

Layout:
    sources    reading registers with declared schemas; mart, score and cache
               storage; JDBC access
    functions  column expressions: month arithmetic, date parsing, district
               codes, decimal rounding
    operators  DataFrame -> DataFrame building blocks
    plans      the mart and index jobs and the end-to-end runs
    streaming  Structured Streaming variants of the incremental jobs
    catalog    named runs of every job over a folder of registers
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
