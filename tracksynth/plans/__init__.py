"""Jobs: the named pipelines composed from the operators, as functions of
(spark, input folder) that read the input tables and return (and, where
the job delivers a table, write) their result."""
