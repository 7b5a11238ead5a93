"""sparkwright: DataFrame-first analytics jobs on Apache Spark.

Sub-packages:

* ``sources``   - table readers with explicit schemas, text/delimited scans, sinks.
* ``functions`` - column expressions (tokenisers, hashed randomness, array maths).
* ``operators`` - DataFrame -> DataFrame building blocks (counts, ranking, graph,
  statistics, sampling, images, feature engineering).
* ``models``    - model fitting on Spark: least squares, penalised fits, gradient
  descent, trees and tuning, metrics, and neural networks trained on executors.
* ``streaming`` - Structured Streaming jobs (windowed and running word counts,
  block-list filtering) with checkpointed, restartable sinks.
* ``plans``     - named jobs that bind the operators to concrete tables.
"""

__version__ = "0.1.0"
