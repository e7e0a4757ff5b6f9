"""End-to-end jobs, grouped by domain.

Every job is called as ``job(spark, source, ...)`` and returns a DataFrame. ``source`` is the
input table directory or a :class:`~tvmeasure.sources.tables.Tables`. Jobs that write tables
take the destination directory as ``output``.
"""
