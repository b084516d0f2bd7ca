"""quill: author attribution for product reviews, built on Spark DataFrames.

The package turns a bulk dump of JSON review records into per-review
features (helpfulness, stars, sentence sentiment), picks the most prolific
authors, computes two flavours of TF-IDF, assembles training tables and
trains multi-class author models with MLlib.  Feed deliveries are parsed,
quarantined and merged, in batch or as a Structured Streaming job.

Layout:

* ``quill.functions``  Column -> Column expressions (text, votes, sentiment).
* ``quill.operators``  DataFrame -> DataFrame steps (numbering, selection,
  TF-IDF, metrics, sketches, feed handling).
* ``quill.sources``    readers and writers (parquet tables, JSON lines, CSV,
  the tab-separated sparse-vector format, stored tables).
* ``quill.ml``         MLlib author models.
* ``quill.streaming``  Structured Streaming feed jobs.
* ``quill.plans``      end-to-end jobs that read a folder of tables.
"""

__version__ = "0.1.0"
