"""racelake: motor-racing statistics as Spark jobs.

Landed API responses are parsed and loaded into raw tables, typed and
de-duplicated into processed tables, and joined into presentation tables and
reports.  Every step is a DataFrame function; sinks are separate steps.
"""

__version__ = "0.1.0"
