"""Every analysis and job, exposed as a function of ``(spark, data_dir)`` over a directory of input tables.

Jobs that persist data write to a new store in the shared checkpoint directory and return what they
wrote. To keep their outputs, call the same job in ``plans`` or ``streaming`` with your own store.
"""
