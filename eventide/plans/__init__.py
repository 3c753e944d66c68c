"""Named jobs. Each takes ``(spark, data_dir)`` plus optional parameters and returns a
DataFrame; jobs that write tables or files take their output folder as a parameter
and default to a fresh folder under the session's checkpoint root."""
