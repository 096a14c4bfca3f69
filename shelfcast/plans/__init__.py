"""Built-in jobs and reports. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that write output also accept an ``output_dir``. If it is omitted, they write to a new directory
under the shared checkpoint directory.
"""
