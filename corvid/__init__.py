"""corvid: Spark-native analytics jobs over sports, sales, imaging, weather,
sensor, text and retail data.

Every operator takes and returns a lazy ``pyspark.sql.DataFrame``; nothing is
collected to the Spark driver except model coefficients and stream progress.

Sub-packages:

* ``corvid.sources``   -- readers for Parquet, CSV, JSON Lines, text and PNG folders
* ``corvid.functions`` -- reusable Column expressions (strings, time, images)
* ``corvid.operators`` -- DataFrame -> DataFrame analyses, one module per subject
* ``corvid.plans``     -- end-to-end jobs ``job(spark, data_dir) -> DataFrame``
                          over a folder of ``<table>.parquet`` files, with the
                          DuckDB SQL that states what each job returns
* ``corvid.streaming`` -- Structured Streaming versions of the retail jobs
"""

__version__ = "0.1.0"
