"""Whole jobs over a folder of input tables.

Every public job function takes ``(spark, root)`` - a session and the folder
holding ``<table>.parquet`` inputs - plus keyword parameters, and returns a
DataFrame.  Jobs that must persist results write them under the session's
shared work folder (see :mod:`pricewise.session`) and return the table read
back from there.
"""
