"""galecast: storm, facility and fuel-price analytics as Spark DataFrame jobs.

The package relates moving hazards (tropical storms) to the facilities they
threaten and to the weekly fuel prices that follow.  Every stage is a plain
``DataFrame -> DataFrame`` function so that jobs compose with ``df.transform``
and run unchanged from a laptop to a large cluster:

* ``sources``    parse landed payloads (RSS XML, best-track text, JSON) on executors
* ``functions``  column expressions (coordinates, timestamps, distances, weather)
* ``operators``  cleaning, proximity joins, weekly features, serving and ML operators
* ``plans``      end-to-end jobs that read raw tables and write layered tables
* ``streaming``  Structured Streaming forms of the scheduled jobs
"""

__version__ = "0.1.0"
