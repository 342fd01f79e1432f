"""Job entry points.

Every public function in these modules is a job. It takes a SparkSession and the directory of the
input tables, and returns its result as a DataFrame. Jobs that write output also take ``out_dir``:
rerunning with the same directory resumes from its existing state, and omitting it creates a new
directory under ``spark.checkpoint.dir``. Input tables are never modified.
"""
