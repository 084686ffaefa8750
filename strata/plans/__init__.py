"""Runnable jobs.

Every job takes the session and the folder of input tables
(``tables_dir``), reads what it needs, and returns a DataFrame.  Jobs that
write a lake take ``lake_root`` (a fresh folder under the session's shared
checkpoint location when omitted) and return what they read back.
"""
