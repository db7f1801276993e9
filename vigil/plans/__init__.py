"""Ready-to-run jobs. Each takes a SparkSession and the folder holding the
project tables and returns the job's result as a DataFrame; jobs that publish
tables write them under the session's shared folder (``spark.checkpoint.dir``)."""
