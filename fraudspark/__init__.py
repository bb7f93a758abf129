"""Card-payment fraud analytics on Spark.

Subpackages:

* ``functions`` - column expressions: strict calendar parsing and the
  time- and age-derived columns;
* ``operators`` - DataFrame operators: reports, encoding, spending ratios,
  exact ordering, the stratified split, metrics, the fitted featurizer and
  the model pipelines;
* ``sources`` - table schemas and readers, CSV and JDBC sources and sinks;
* ``plans`` - whole jobs over a folder of payment tables;
* ``streaming`` - Structured Streaming jobs over the live payment feed.
"""
