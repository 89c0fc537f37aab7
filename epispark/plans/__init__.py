"""Reports and jobs that run against a folder of stored tables.

Every public function takes (spark, tables_dir) first and returns a
DataFrame; report parameters have defaults.
"""
