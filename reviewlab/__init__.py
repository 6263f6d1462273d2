"""reviewlab: product-review analytics and recommendation as Spark DataFrame jobs.

Layout:
  sources    typed readers and writers (tables, raw record lines, CSV, caches, submissions)
  functions  column expressions (dates, hashes, category levels, tokenizers)
  operators  DataFrame -> DataFrame building blocks (cleaning, stats, ranks, splits,
             features, text, rating models, recommenders, classifiers, metrics)
  plans      table-level jobs: each takes (spark, data_dir) and returns a DataFrame
  streaming  Structured Streaming versions of the ingest and running-summary jobs
"""

__version__ = "0.1.0"
