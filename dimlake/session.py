"""Spark session tuning for these jobs. None of these settings affect results."""

# The jobs build many wide plans and start many short streams, so Spark's fixed overhead adds up.
SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column costs several calls into the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Per-session class loaders force every stream to recompile its generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}
