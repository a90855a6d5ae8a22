"""hirescope: recruitment-postings analytics on Apache Spark.

Raw job postings (free Chinese text scraped from job boards) are cleaned into
typed columns -- openings, salary range, first industry, city and bare title --
and turned into labour-market metrics for one profession or many at once.
Every operator is a lazy DataFrame-to-DataFrame function built from Spark's
own expressions, so Catalyst plans it and executors run it in parallel.

Layout:
    hirescope.schema       declared table schemas
    hirescope.functions    column expressions (parsers, folding, labels, dates)
    hirescope.sources      reading and writing tables
    hirescope.operators    DataFrame operators (cleaning, metrics, vocabulary, ...)
    hirescope.plans        runnable jobs of (spark, data_dir) over stored tables
    hirescope.streaming    Structured Streaming versions of the jobs
"""

__version__ = "0.1.0"
