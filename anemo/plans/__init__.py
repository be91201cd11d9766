"""Batch jobs. Each reads the tables of one folder and returns a DataFrame.

Jobs that also write (readings, rejects, exports) put their sinks in a folder
under the session's ``spark.checkpoint.dir`` unless the caller names one, and
return what they wrote, read back from the sink.
"""
