"""Spark jobs that load corrections of monthly banking data.

A correction file is a set of records in the staging table. Keys files name
customers or accounts to re-extract from the monthly masters; measure files
carry the corrected values themselves. The package decodes the records,
validates whole files, selects the affected source rows with distributed
joins, numbers and stamps them with lineage, and writes them so that a file
can be reloaded safely. Everything is expressed with DataFrame operations so
that Catalyst plans it and no record passes through the Spark driver.
"""

__all__ = ["specs"]
