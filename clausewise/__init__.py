"""clausewise: contract-portfolio analytics on Spark.

The package turns a landing folder of contract files into clause tables
(bronze, silver, gold), reports on the portfolio, keeps a clause search
index in step with its source, and answers tables of questions with cited
sources. Every operator is a ``DataFrame -> DataFrame`` function built from
Spark SQL expressions, so Catalyst plans the work and nothing is collected to
the driver.

Subpackages:

* ``sources``   -- reading the input tables and writing catalog tables.
* ``functions`` -- column expressions shared by the operators.
* ``operators`` -- batch operators (cleaning, roll-ups, reports, search...).
* ``streaming`` -- Structured Streaming jobs (ingest, live cleaning, index
  sync, continuous answering).
* ``plans``     -- end-to-end jobs that read a folder of tables and return a
  result DataFrame.
"""

__all__ = ["session"]
