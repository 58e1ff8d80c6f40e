"""corpuslens: text analytics over document uploads and streams on Apache Spark.

Subpackages:

``functions``  column expressions (tokenizers, integer parsing, sketch math, UTC dates)
``operators``  DataFrame-to-DataFrame transformations (corpus, counts, TF-IDF, sketches)
``sources``    tables, count files, SequenceFiles and snapshots
``plans``      the jobs, each a function of (session, table folder)
``streaming``  Structured Streaming jobs (ingest, running term frequency, running distinct)
"""
