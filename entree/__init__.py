"""entree: binary entropy decision trees and the data jobs around them, on PySpark.

Subpackages:

* :mod:`entree.functions` - column expressions (entropy, gain, split buckets, parsing);
* :mod:`entree.sources` - table readers and the raw CSV line scan;
* :mod:`entree.operators` - DataFrame operators: preparation, split statistics,
  the tree trainer and scorer, stored models, evaluation;
* :mod:`entree.plans` - jobs over a folder of Parquet tables;
* :mod:`entree.streaming` - Structured Streaming jobs.
"""

__version__ = "0.1.0"
