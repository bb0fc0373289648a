"""tamiz: a PySpark library that takes messy tables from raw files to evaluated models.

Layers:

* ``tamiz.functions`` - Column -> Column helpers (text normalisation, recoding, bands).
* ``tamiz.operators`` - DataFrame -> DataFrame operators (profiling, cleaning, statistics,
  ordered numbering, rule-checked table maintenance).
* ``tamiz.models`` - model fitting and evaluation on Spark (GLMs, naive Bayes, trees, metrics).
* ``tamiz.sources`` - readers and writers (Parquet tables, CSV, whole-text files, JSON shredding).
* ``tamiz.streaming`` - Structured Streaming jobs for continuously maintained tables.
* ``tamiz.plans`` - the end-to-end jobs for each dataset, each a function ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
