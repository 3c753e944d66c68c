"""eventide: batch and streaming event analytics on Spark DataFrames.

Sub-packages:

* ``sources``   - reading raw feeds, validating them, and the wide-column cell store.
* ``functions`` - column expressions (tokenizers, grid geometry, SQL functions).
* ``operators`` - reusable DataFrame operators (sliding windows, top-N, running
  totals, global ordering, substring lookup, route walking, regression).
* ``plans``     - the named jobs, each ``fn(spark, data_dir) -> DataFrame``.
* ``streaming`` - Structured Streaming forms of the jobs, with checkpoints.

``session`` builds a UTC session with adaptive execution and names run folders
under ``spark.checkpoint.dir``; ``workers`` ships library code to Python workers;
``python -m eventide <module>.<job> <data_dir>`` runs one job from the shell.
"""

__version__ = "0.1.0"
