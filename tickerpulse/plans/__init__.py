"""Batch jobs and reports. Each module pairs DataFrame transforms with a job
function ``(spark, base) -> DataFrame`` that reads the named tables under
``base`` and runs the transform over them whole."""
