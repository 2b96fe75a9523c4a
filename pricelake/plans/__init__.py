"""Jobs: each reads landed tables from a source folder, runs operators, publishes results.

Every job takes ``(spark, source_dir)`` and returns a DataFrame. Jobs whose
work includes writing a table publish it under the warehouse folder (see
``pricelake.config.warehouse_dir``) and return the committed table.
"""
