"""Ready-made jobs over the incident tables.

Every public function here takes a ``SparkSession`` and the folder that holds
the tables, and returns a lazy DataFrame.  The ``.sql`` files beside the
modules state, in plain SQL over the same tables, what several of the jobs
return; the test suite checks the jobs against them.
"""
