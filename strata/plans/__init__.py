"""Jobs over the standard table layout.

Each job takes ``(spark, base)`` where ``base`` is the folder holding one
``<table>.parquet`` dataset per table, reads what it needs and returns the
result DataFrame (lazily, unless the job must write tables on the way).
"""
