"""linkwise: customer identity resolution on Spark.

Customer records land as batches of CSV lines.  linkwise conforms and
cleanses them, matches each record against a master table with exact
matching rules, and keeps an append-only master in which every record
either starts a new entity or becomes a linked version of a known one.

Everything is expressed with DataFrames, Spark SQL and Structured
Streaming; the package layout is

* ``sources``   - reading the landed feed, the ledger, the numbering plan,
                  landing and reading CSV batch files, and the table store;
* ``functions`` - column-level cleansers (ids, email, landline, mobile),
                  composite keys and audit stamps;
* ``operators`` - load ordering, deterministic ids, rule matching and
                  entity resolution;
* ``plans``     - the named jobs a data team runs, each a function of
                  ``(spark, data_dir)`` returning a DataFrame;
* ``streaming`` - the raw ingest stream and the continuous resolver.
"""

__version__ = "0.1.0"
