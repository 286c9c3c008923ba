"""PySpark pipelines that turn messy tables into reports and predictions.

The packages are layered in this order:

* ``functions``: column expressions for text, dates, numbers and JSON.
* ``operators``: DataFrame transformations that are robust to key skew.
* ``sources``: declared schemas, files, catalog tables and history tables.
* ``features`` and ``models``: encodings, splits, MLlib estimators and model evaluation.
* ``plans`` and ``streaming``: end-to-end batch and streaming jobs.
"""

__version__ = "0.1.0"
