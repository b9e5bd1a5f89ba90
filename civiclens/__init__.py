"""civiclens: community analytics on Spark.

Relates a city's census (income, education), crime statistics, business
licences and 311 service requests per community, as DataFrame jobs that scale
with the data.  See README.md for the list of jobs and how to run them.
"""

__version__ = "0.1.3"
